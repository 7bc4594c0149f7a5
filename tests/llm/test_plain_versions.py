"""Mixing, quality votes, benchmark leaks and sharding against plain Python versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobtrawl.llm import decontamination, mixing, quality_votes, sharding


def invented(pick: np.random.Generator, count: int) -> list[str]:
    return ["".join(pick.choice(list("abcdeghilmnorstu"), 7)) for _ in range(count)]


def plain_targets(sizes: dict, weights: tuple[int, ...]) -> dict:
    """All words by weight; what exceeds three times a source goes to the others, until nothing does."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / free for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_equals_rates_found_by_bisection(spark):
    pick = np.random.default_rng(11)
    share = {"a": 0.62, "b": 0.03, None: 0.05, "d": 0.3}
    rows = [(i, list(share)[pick.choice(4, p=list(share.values()))], int(pick.lognormal(4, 1))) for i in range(2000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(5), ["doc_id"]).collect()
    sources = defaultdict(Counter)
    for _, source, size in rows:
        sources[source][size] += 1
    targets = plain_targets({s: sum(n * c for n, c in sizes.items()) for s, sizes in sources.items()}, (1, 2, 3))
    assert {r.source: r.target for r in mixed} == pytest.approx(targets)
    assert any(targets[s] == 3 * sum(n * c for n, c in sizes.items()) for s, sizes in sources.items())
    copies = Counter()
    for r in mixed:
        copies[r.source, r.size] += r.copies
    for source, sizes in sources.items():
        mean = sum(n * c for n, c in sizes.items()) / sum(sizes.values())

        def rate(size: int, dual: float) -> float:
            return min(3.0, math.exp(min(dual * size / mean, 50)))

        low, high = -60.0, 60.0
        for _ in range(200):
            dual = (low + high) / 2
            enough = sum(n * c * rate(n, dual) for n, c in sizes.items()) >= targets[source]
            low, high = (low, dual) if enough else (dual, high)
        if targets[source] < 3 * mean * sum(sizes.values()):
            assert all(abs(copies[source, n] - c * rate(n, high)) < 1.001 for n, c in sizes.items())


def test_votes_equal_a_search_over_all_labelled_texts(spark):
    pick = np.random.default_rng(12)
    texts = [" ".join(w.upper() if i % 3 == 0 and n % 4 == 0 else w for n, w in enumerate(invented(pick, int(pick.integers(3, 60)))))
             for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    votes = quality_votes.fit(docs, spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)], "doc_id long, label int"))
    classes = quality_votes._character_classes()
    vectors = [votes.project(quality_votes.term_weights(t, classes)[None])[0].astype(float) for t in texts]
    got = {r.doc_id: r.score for r in quality_votes.score(docs, votes).collect()}
    for i, vector in enumerate(vectors):
        near = sorted(((float(vector @ vectors[j]), int(j % 3 > 0)) for j in range(120)), reverse=True)[:quality_votes.NEIGHBOURS]
        power = [max(cosine, 1e-3) ** quality_votes.SHARPNESS for cosine, _ in near]
        assert got[i] == pytest.approx(sum(p * label for p, (_, label) in zip(power, near)) / sum(power), abs=1e-3)


def test_leaks_equal_a_comparison_at_every_place(spark):
    """Passages of any length with some words exchanged, against a slow search along all alignments."""
    pick = np.random.default_rng(13)
    items = {n: invented(pick, int(pick.integers(12, 70))) for n in range(25)}
    docs = {}
    for i in range(150):
        item = items[i % 25]
        length = int(pick.integers(4, len(item) + 1))
        start = int(pick.integers(0, len(item) - length + 1))
        passage = [w if pick.random() > 0.06 else "exchanged" for w in item[start:start + length]]
        docs[i] = invented(pick, int(pick.integers(0, 40))) + passage + invented(pick, int(pick.integers(0, 40)))
    expected = set()
    for i, doc in docs.items():
        for n, item in items.items():
            for shift in range(-len(item), len(doc)):
                same = [0 <= k + shift < len(doc) and doc[k + shift] == w for k, w in enumerate(item)]
                held = sum(s and sum(same[max(0, k - 2):k + 3]) > 2 for k, s in enumerate(same))
                if held >= min(0.6 * len(item), 13):
                    expected.add((i, n))
    found = decontamination.report_leaks(
        spark.createDataFrame([(i, " ".join(d)) for i, d in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert 40 < len(expected) < 140


def plain_differencing(sizes: list[int], shards: int) -> list[int]:
    parts = [[size] + [0] * (shards - 1) for size in sizes]
    while len(parts) > 1:
        parts.sort(key=lambda p: max(p) - min(p))
        a, b = sorted(parts.pop()), sorted(parts.pop(), reverse=True)
        parts.append([x + y for x, y in zip(a, b)])
    return sorted(parts[0])


def test_shards_equal_plain_differencing(spark):
    pick = np.random.default_rng(14)
    sizes = [int(s) for s in pick.choice(100_000, 200, replace=False) + 1]
    groups = spark.createDataFrame([(str(i), s) for i, s in enumerate(sizes)], "part string, bytes long")
    sums = Counter()
    for r in sharding.place_groups(groups, 7).collect():
        sums[r.shard] += sizes[int(r.part)]
    assert sorted(sums.values()) == plain_differencing(sizes, 7)


def test_equal_texts_share_a_shard_unless_they_exceed_it(spark):
    pick = np.random.default_rng(15)
    texts = [" ".join(invented(pick, int(pick.integers(1, 40)))) for _ in range(150)]
    rows = [(i, texts[i % 150]) for i in range(450)] + [(1000 + i, "the same text everywhere") for i in range(3000)]
    placed = sharding.place_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=5).collect()
    shards, sums = defaultdict(set), Counter()
    for r in placed:
        shards[r.text].add(r.shard)
        sums[r.shard] += len(r.text) + sharding.OVERHEAD
    assert len(placed) == len(rows) and len(shards.pop("the same text everywhere")) > 1
    assert all(len(s) == 1 for s in shards.values())
    assert max(sums.values()) - min(sums.values()) < 0.02 * sum(sums.values()) / 5
