"""Fingerprint groups, whitening and ranked search against plain versions over all rows.

All texts and vectors below are made up for the tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from jobtrawl.llm import jobs, lexical_search, simhash, whitening

BIG = 2 ** 60 + 1


def made_up_words(seed: int, words: int, kinds: int = 400) -> list[str]:
    pick = np.random.default_rng(seed)
    return [f"w{int(kinds * pick.random() ** 3)}x" for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n ", "Word", "word", "a b c", "Überall ÄÖ, W1x w1x!"]
    base = made_up_words(1, 300)
    texts += [" ".join(base), " ".join(base)] + [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(0, 300, 9)]
    texts += [" ".join(made_up_words(i, 5 + 7 * (i % 30))) for i in range(2, 200)] + [" ".join(made_up_words(999, 20_000))]
    rows = [(BIG + 2 * i, t, 0, "clash") for i, t in enumerate(texts)] + [(None, texts[7], 0, ""), (BIG + 14, texts[7], 0, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, fingerprint string").repartition(5).checkpoint()


def plain_fingerprint(text: str | None, length: int) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(found[i:i + length]) for i in range(max(1, len(found) - length + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], most: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if group[i] != group[j] and (a ^ b).bit_count() <= most:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_fingerprint_groups_equal_all_pairs(docs):
    rows = docs.collect()
    prints = [plain_fingerprint(r.text, 4) for r in rows]
    groups = plain_components(prints, 4)
    least = {g: min((r.doc_id for r, h in zip(rows, groups) if h == g and r.doc_id), default=None) for g in groups}
    expected = Counter((r.doc_id, p - (p >> 63 << 64), least[g]) for r, p, g in zip(rows, prints, groups))
    assert len(set(groups)) < len(set(prints))
    assert Counter(map(tuple, simhash.label_components(docs, 4, 4).collect())) == expected
    assert simhash.label_components(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most,chance", [(1, 8), (4, 8), (4, 2 ** -8), (9, 8)])
def test_fingerprints_near_each_other_are_linked(spark, monkeypatch, most, chance):
    pick = np.random.default_rng(most)
    prints = [int(x) for x in pick.integers(0, 2 ** 63, 60)]
    for _ in range(600):  # walks of a few bits from there, some in crowds
        start = prints[int(pick.random() ** 2 * len(prints))]
        prints.append(start ^ sum(1 << int(b) for b in set(pick.integers(0, 64, pick.integers(1, most + 4)))))
    if chance < 1:  # as with so many fingerprints that segments must be long
        monkeypatch.setattr(simhash, "segments", lambda n, most, real=simhash.segments: real(2 ** 40, most))
    signed = [p - (p >> 63 << 64) for p in prints]
    roots = dict(map(tuple, simhash.link(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), most).collect()))
    groups = plain_components(prints, most)
    assert len({(g, roots.get(p, p)) for g, p in zip(groups, signed)}) == len(set(groups)) == len({roots.get(p, p) for p in signed})


def test_crowds_are_joined_without_all_pairs(spark):
    crowd = [(int(sum(1 << 3 * b for b in range(12) if i >> b & 1)),) for i in range(4096)]
    table = spark.createDataFrame(crowd, "fingerprint long")
    assert len({r.root for r in simhash.link(table, 4).collect()}) == 1
    cut = simhash.segments(4096, 4)
    assert simhash._join_crowds(table, cut).count() <= 65 * 4096


def plain_whitening(x: np.ndarray, most: int):
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    used = np.argsort(-values)[:most]
    used = used[values[used] > 1e-12 * values.max()]
    return centred @ axes[:, used] / np.sqrt(values[used]), values[used] / values.sum()


@pytest.mark.parametrize("kind", ["steep", "flat", "equal variances"])
def test_whitening_equals_an_eigendecomposition(spark, kind):
    pick = np.random.default_rng(4)
    x = pick.standard_normal((500, 40))
    if kind == "steep":
        x = x * 0.5 ** np.arange(40)
    elif kind == "flat":
        x = np.hstack([x[:, :7], x[:, :7] * 2, np.ones((500, 3))])
    elif kind == "equal variances":
        x = np.vstack([np.eye(20), -np.eye(20)])
    table = spark.createDataFrame([(v.tolist(),) for v in x], "vector array<double>").repartition(3)
    fitted = whitening.fit(table, 12)
    expected, shares = plain_whitening(x, 12)
    got = np.array([r.whitened for r in whitening.whiten(table, fitted).collect()])
    assert fitted.spread / fitted.trace == pytest.approx(shares, rel=1e-9) and fitted.identity_error < 1e-9
    again = np.array([r.vector for r in table.collect()])
    assert got == pytest.approx(fitted.apply(again), abs=1e-12)
    if kind != "equal variances":
        mine = fitted.apply(x)
        assert mine * np.sign((mine * expected).sum(axis=0)) == pytest.approx(expected, abs=1e-6)


def test_few_components_of_long_vectors(spark):
    x = np.random.default_rng(5).standard_normal((800, 200)) * 0.8 ** np.arange(200)
    passes = []

    def multiply(p):
        passes.append(1)
        u = (x - x.mean(axis=0)) @ p
        return (x - x.mean(axis=0)).T @ u, u @ u

    axes, values = whitening.bidiagonalise(multiply, 200, 5)
    exact = np.linalg.svd(x - x.mean(axis=0))
    assert values == pytest.approx(exact[1][:5], rel=1e-12) and len(passes) < 100
    assert np.abs(np.diag(axes.T @ exact[2][:5].T)) == pytest.approx(1, abs=1e-12)


def test_whitened_embeddings_leave_out_broken_vectors(spark, tmp_path):
    pick = np.random.default_rng(6)
    good = pick.standard_normal((60, 5)).tolist()
    rows = [(BIG + 2 * i, v, 1, 1.0) for i, v in enumerate(good)] + [
        (1, None, 1, 1.0), (2, [1.0, None, 1.0, 1.0, 1.0], 1, 1.0), (3, [float("nan")] * 5, 1, 1.0), (4, [float("inf")] * 5, 1, 1.0),
        (None, good[0], 1, 1.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, whitened double")
    table.write.parquet(f"{tmp_path}/a/embeddings.parquet")
    got = jobs.whiten_embeddings(spark, f"{tmp_path}/a").collect()
    steps = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in good + [good[0]]]
    total = [sum(c) for c in zip(*steps)]
    expected = {i: sum((61 * c - s) ** 2 for c, s in zip(x, total)) for i, x in zip([r[0] for r in rows[:60]] + [None], steps)}
    assert {r.vec_id: r.deviation for r in got} == expected and len(got) == 61 * 5 and {r.n for r in got} == {61}
    assert sum({r.component: r.explained for r in got}.values()) == pytest.approx(1)
    table.limit(0).write.parquet(f"{tmp_path}/b/embeddings.parquet")
    assert jobs.whiten_embeddings(spark, f"{tmp_path}/b").count() == 0


def plain_search(docs, items, winners=10):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(r.doc_id, Counter(terms(r.text))) for r in docs]
    n, length = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scored = []
        for doc_id, c in held:
            m = 25 + (75 * sum(c.values()) * n) // max(length, 1)
            scored.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in terms(text) if c[t]), doc_id is None, doc_id or 0))
        found += [(item, i + 1, None if none else doc_id, -s) for i, (s, none, doc_id) in enumerate(sorted(scored)[:winners]) if s]
    return found


@pytest.mark.parametrize("letters,batch", [(lexical_search.BLOCK_LETTERS, 10_000), (300, 40)])
def test_search_equals_scoring_every_document(spark, docs, monkeypatch, letters, batch):
    monkeypatch.setattr(lexical_search, "BLOCK_LETTERS", letters)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    items = [(i, " ".join(made_up_words(i, 12))) for i in range(2, 30)] + [
        (50, None), (51, "?!"), (52, "nowhere"), (53, "w0x"), (54, "w0x w1x W0X"), (55, "ÄÖ überall"), (56, "new word")]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, rank int")
    try:
        got = [tuple(r) for r in lexical_search.search(docs, table).collect()]
        assert sorted(got) == sorted(plain_search(docs.collect(), items), key=lambda r: r[:2])
        assert lexical_search.search(docs.limit(0), table).count() == lexical_search.search(docs, table.limit(0)).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_frequent_terms_create_no_accumulators(spark, docs):
    rare = lexical_search.Query(np.array([0, 1]), np.array([90, 1]), np.array([9100, 100]))

    class Few(lexical_search.Postings):
        def __init__(self):
            self.size, self.read = 1000, []

        def of(self, term):
            self.read.append(term)
            return (np.arange(20), np.full(20, 100)) if term == 0 else (np.arange(1000), np.full(1000, 100))

    found, scores = Few().scores(rare, 0, 10)
    assert found.tolist() == list(range(20)) and set(scores) == {9100}
