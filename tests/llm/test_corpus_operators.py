"""Corpus operators against plain Python versions and hand-made odd rows.

All texts, secrets and personal data below are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtrawl.llm import (decontamination, jobs, line_dedup, mixing, quality_rules, quality_votes, secret_scan, sharding,
                          signature_trees, surrogates, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string, shard string"


def sentence(seed: int, words: int) -> str:
    pick = np.random.default_rng(seed)
    return " ".join("".join(pick.choice(list("abcdeghilmnorstu"), 5)) for _ in range(words))


LONG = sentence(1, 3000)
BASE = sentence(2, 120)
NEAR = BASE.replace(BASE.split()[60], "other", 1)
TEXTS = [None, "", " \n\t ", "word", "Word", BASE, BASE, NEAR, LONG, BASE + " " + sentence(3, 100), "a b\na b\n\nc d e\na b",
         sentence(4, 60), "one two three " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", 1, "clash", "clash", "clash") for i, t in enumerate(TEXTS)]
    rows += [rows[5], (None, BASE, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_equal_a_plain_count(docs, empty):
    for r in quality_rules.judge(docs).collect():
        w = words_of(r.row.text)
        grams = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i, g in enumerate(zip(w, w[1:], w[2:])) if grams[g] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (r.row.text or "").split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert quality_rules.keep_good(empty).count() == 0


def test_similar_documents_equal_all_pairs(docs, empty):
    rows = docs.collect()
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if (w := words_of((r.text or "").lower())) else set()
            for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = Counter((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, signature_trees.label_components(docs).collect())) == expected
    assert signature_trees.label_components(empty).count() == 0
    kept = signature_trees.keep_first(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.where(F.col("text").isin(BASE, NEAR)).collect()] == [5]


def test_large_families_are_joined_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(signature_trees, "BLOCK_SHINGLES", 600)
    words = BASE.split()
    copies = [(i, " ".join(words[:i] + [f"new{i}"] + words[i + 1:])) for i in range(30)]
    found = signature_trees.label_components(spark.createDataFrame(copies, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_most_blocks_of_a_family_are_never_compared(spark, monkeypatch):
    """Texts that share a passage are one family, of many sizes; each has a longer near copy, and groups equal all pairs."""
    monkeypatch.setattr(signature_trees, "BLOCK_SHINGLES", 800)
    texts = []
    for i in range(60):
        own = sentence(300 + i, 20 + 6 * i)
        texts += [f"{BASE} {own}", f"{BASE} {own} {sentence(600 + i, (140 + 6 * i) // 8)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert 20 < len(set(group)) < len(texts)
    compared = []
    plain = signature_trees.open_pairs
    monkeypatch.setattr(signature_trees, "open_pairs", lambda *given: compared.append((given[0], plain(*given))) or compared[-1][1])
    found = {r.doc_id: r.component_id for r in signature_trees.label_components(docs).collect()}
    assert found == dict(enumerate(group))
    members, pairs = compared[0]
    blocks = members.select("family", "block").distinct().count()
    assert blocks > 20 and pairs.count() < blocks * (blocks - 1) / 2 / 3


def test_mix_meets_its_targets(spark, empty):
    pick = np.random.default_rng(3)
    rows = [(i, f"s{i % 4}" if i % 9 else None, int(pick.integers(0, 400))) for i in range(3000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long"), ["doc_id"]).collect()
    assert len(mixed) == 3000 and max(r.copies for r in mixed) <= 3
    total = sum(r[2] for r in rows)
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(total)
    for source in {r.source for r in mixed}:
        part = [r for r in mixed if r.source == source]
        assert part[0].target <= 3 * part[0].source_size
        assert sum(r.copies * r.size for r in part) == pytest.approx(part[0].target, abs=400)
    assert mixing.repeat_documents(empty).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(docs, empty):
    placed = sharding.place_documents(docs, shards=3)
    assert placed.columns == [c for c in docs.columns if c != "shard"] + ["shard"]
    slots = sharding.number_slots(sharding.balance(sharding.with_keys(docs).drop("row"), 3)).collect()
    for shard in {r.shard for r in slots}:
        assert sorted(r.slot for r in slots if r.shard == shard) == list(range(sum(r.shard == shard for r in slots)))
    parts = np.zeros((500, 8), dtype=np.int64)
    parts[:, 0] = np.random.default_rng(1).integers(1, 10_000, 500)
    sums = np.bincount(sharding.difference(parts)[:, 0], parts[:, 0], minlength=8)
    assert sums.max() - sums.min() < 50
    assert sharding.place_documents(empty).count() == 0


def test_secrets_equal_plain_matching(spark):
    texts = [None, "", "Token = 'abc123def' and secret:short then password = longenough", "AKIA" + "B7" * 9, "AKIAAKIAX",
             "é " + "0123456789abcdef" * 2 + " api-key: nothing1", "tokentoken:secret=abcdefg", "xx api_key=\"" + "f" * 40]
    found = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: r.s for r in found.select("row.doc_id", secret_scan.listed(F.col("spans")).alias("s")).collect()}
    plain = {"assign": (secret_scan.RULES[0].pattern, lambda m: len(m[2]) >= 6),
             "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), n, k, m.end()) for n, (k, (p, ok)) in enumerate(plain.items())
                       for m in re.finditer(p, text or "", re.A) if ok(m))
        assert got[i] == ",".join(f"{k}:{a}:{b}" for a, _, k, b in spans)
    assert secret_scan.mandatory_trigrams("ab?cde[0-9]+x") == [[["abc", "bcd", "cde"], ["acd", "cde"]]]


def test_leaks_are_found_despite_exchanged_words(spark, docs, empty):
    item = sentence(9, 40)
    changed = " ".join("zzz" if i % 9 == 4 else w for i, w in enumerate(item.split()))
    rows = [(100, f"{LONG} {item} tail"), (101, f"{BASE}, {changed.upper()}!"), (102, " ".join(item.split()[:12]) + " " + BASE)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    more = spark.createDataFrame(rows, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    assert {(r.doc_id, r.item_id) for r in decontamination.report_leaks(more, benchmark).collect()} == {(100, 7), (101, 7)}
    assert decontamination.drop_leaks(docs, benchmark).count() == docs.count()
    assert decontamination.drop_leaks(empty, benchmark).count() == 0


def test_long_copies_are_leaks_whatever_their_share_of_the_item(spark):
    words = sentence(10, 200).split()
    rows = [(1, f"{BASE} {' '.join(words[50:63])} {BASE}"), (2, f"{BASE} {' '.join(words[50:62])} {BASE}"),
            (3, f"{' '.join(words[:10])} more {' '.join(words[10:20])}"),
            (4, f"{' '.join(words[:10])} {BASE} {' '.join(words[100:110])}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    assert {(r.doc_id, r.words_found) for r in decontamination.report_leaks(docs, benchmark).collect()} == {(1, 13), (3, 20)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()} == {2, 4}


def test_short_items_are_found(spark):
    words = sentence(11, 15).split()
    changed = " ".join("zzz" if i in (2, 5, 9, 12) else w for i, w in enumerate(words))
    rows = [(1, f"{BASE} {changed} {BASE}"), (2, f"{BASE} Who wrote it? {BASE}"), (3, "Who wrote"), (4, f"{BASE} eureka"),
            (5, "one two three four six"), (6, "one two three four five")]
    benchmark = [(7, " ".join(words)), (8, "who wrote it"), (9, "Eureka!"), (10, "one two three four five"), (11, "")]
    found = decontamination.report_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame(benchmark, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 8), (4, 9), (6, 10)}


def test_repeated_passages_are_deleted_from_later_documents(spark, docs, empty):
    passage = "\n".join(sentence(20 + i, 12) for i in range(5))
    rows = [(1, f"first\n{passage}\nend"), (2, f"own line\n\n{passage}\nshared"), (3, "shared"), (4, None)]
    got = {r.row.doc_id: r.text for r in line_dedup.delete_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "own line\n\nshared", 3: "shared", 4: None}
    assert line_dedup.delete_repeats(docs).count() == docs.count()
    assert line_dedup.delete_repeats(empty).count() == 0


def test_surrogates_keep_format_and_identity(spark, docs):
    rows = [(1, "Mail Jo.Doe@mail.example.com, call +49 (030) 555-1234."), (2, "jo.doe@MAIL.example.com or Frau Erika Beispiel"),
            (3, "Card 1234 5678 1234 5678 or 1234567812345678, host 10.20.30.40"), (4, None), (5, "Nothing here 12.")]
    got = {r.row.doc_id: r.text for r in surrogates.replace_entities(
        spark.createDataFrame(rows, "doc_id long, text string"), "test key").collect()}
    assert got[4] is None and got[5] == rows[4][1]
    mail = re.search(r"\w+@[\w.]+\w", got[1])[0]
    assert mail in got[2] and "doe" not in (got[1] + got[2]).lower()
    assert re.search(r"call \+49 \(\d{3}\) \d{3}-\d{4}\.$", got[1]) and "555-1234" not in got[1]
    assert re.search(r"Frau \w+ \w+$", got[2]) and "Beispiel" not in got[2]
    spaced, plain = re.match(r"Card ([\d ]{19}) or (\d{16}),", got[3]).groups()
    assert spaced.replace(" ", "") == plain != "1234567812345678"
    assert surrogates.replace_entities(docs, "k").count() == docs.count()


def test_surrogate_names_follow_a_person_and_are_nobody_elses(spark):
    def replaced(text):
        return surrogates.replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string"), "test key").first().text

    one, dotted, full, other = replaced("Mr Smith, Mr. Smith, Mr John Smith, Mr John Miller").split(", ")
    surname = one.removeprefix("Mr ")
    assert surname != "Smith" and dotted == f"Mr. {surname}" and re.fullmatch(rf"Mr \w+ {surname}", full)
    assert other.split()[1] == full.split()[1] != "John" and other.split()[2] not in (surname, "Miller")
    assert surname not in replaced(f"Mr Smith, Mrs {surname}")


def test_surrogates_reach_every_mention_of_a_person(spark):
    text = "Mr Smith met Mr. Smith's aide. Later John Smith left. The Smith house, IBAN DE12 3456 7890 1234 5678 90, 123-45-6789."
    got = surrogates.replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string"), "test key").first().text
    found = re.fullmatch(r"Mr (\w+) met Mr\. (\w+)'s aide\. Later (\w+) (\w+) left\. The (\w+) house, "
                         r"IBAN (DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d), (\d{3}-\d\d-\d{4})\.", got)
    assert found, got
    assert len({found[1], found[2], found[4], found[5]}) == 1 and found[1] != "Smith" and found[3] != "John"
    assert found[6] not in text and found[7] not in text


def test_surrogate_numbers_are_a_permutation(spark):
    """Every number of one short format gets another one of the same format."""
    numbers = spark.range(10_000).select(F.struct(F.lit("card").alias("kind"), F.concat(
        F.lit("/"), F.lpad(F.col("id").cast("string"), 4, "0")).alias("name")).alias("who"))
    got = {r.who.name[1:]: r.surrogate for r in surrogates.permute_numbers(numbers, "test key").collect()}
    assert set(got) == set(got.values()) and all(old != new for old, new in got.items())
    addresses = spark.range(1000).select(F.struct(F.lit("ip").alias("kind"), F.concat(
        F.lit("10.0."), (F.col("id") / 250).cast("int"), F.lit("."), F.col("id") % 250).alias("name")).alias("who"))
    made = [r.surrogate for r in surrogates.permute_numbers(addresses, "test key").collect()]
    assert len(set(made)) == 1000 and all(len(a.split(".")) == 4 and max(map(int, a.split("."))) < 256 for a in made)


def test_surrogate_names_do_not_run_out(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = ["Q" + "".join(letters[i // 26 ** k % 26] for k in range(4)) for i in range(20_000)]
    docs = spark.createDataFrame([(1, ", ".join(f"Mr {name}" for name in names))], "doc_id long, text string")
    got = surrogates.replace_entities(docs, "test key").first().text.split(", ")
    assert len(set(got)) == len(names) and not set(got) & {f"Mr {name}" for name in names}


def test_learned_scores_tell_held_out_texts_apart(spark, docs):
    insults = ["blorfgan", "krumwitz", "zadplonk"]
    texts = [sentence(100 + i, 40) + (f" {insults[i % 3]} " if i % 4 == 0 else " ") + sentence(900 + i, 30) for i in range(400)]
    machine = toxicity.train([(t, int(i % 4 == 0)) for i, t in enumerate(texts[:320])])
    rest = spark.createDataFrame([(i, t.replace("krumwitz", "krum-wi.tz").replace("zadplonk", "zadplxonk")) for i, t in enumerate(texts) if i >= 320],
                                 "doc_id long, text string")
    right = [(r.score >= 0.3) == (r.doc_id % 4 == 0) for r in toxicity.score(rest, machine).collect()]
    assert np.mean(right) > 0.9
    good = [(i, sentence(i, 60) if i % 2 else "### ".join(sentence(i, 60).upper().split()), i % 2) for i in range(200)]
    table = spark.createDataFrame(good, "doc_id long, text string, label int")
    votes = quality_votes.fit(table, table.where("doc_id < 150").select("doc_id", "label"))
    assert all((r.score >= 0.3) == (r.doc_id % 2 == 1) for r in quality_votes.score(table, votes).collect())
    assert quality_votes.score(docs, votes).where("score between 0 and 1").count() == docs.count()
    assert toxicity.score(docs, machine).where("score between 0 and 1").count() == docs.count()


def test_large_ids_stay_exact_beside_null_ones(spark):
    """Integers beyond 2^53 have no exact floating-point form."""
    ids = [2 ** 60 + 1, 2 ** 60 + 3, None, 2 ** 60 + 5]
    docs = spark.createDataFrame([(i, sentence(50 + n, 60)) for n, i in enumerate(ids)], "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(i, n % 2) for n, i in enumerate(ids)], "doc_id long, label int")
    tables = [signature_trees.label_components(docs), toxicity.score(docs, toxicity.fit(docs, labels)),
              quality_votes.score(docs, quality_votes.fit(docs, labels)), signature_trees.keep_first(docs)]
    for table in tables:
        assert Counter(r.doc_id for r in table.collect()) == Counter(ids)


def test_insults_are_found_in_every_spelling():
    insults = ["blorfgan", "krumwitz", "zadplonk"]  # made up
    examples = [(f"{sentence(i, 40)} {insults[i % 3] if i % 4 == 0 else ''} {sentence(900 + i, 30)}", int(i % 4 == 0)) for i in range(400)]
    machine, alphabet = toxicity.train(examples), toxicity._alphabet()
    spellings = {
        "plain": lambda w, i: w.upper(), "dotted": lambda w, i: ".".join(w), "spaced": lambda w, i: " ".join(w),
        "accented": lambda w, i: w.replace("a", "à").replace("o", "ö").replace("u", "ü"),
        "one letter more": lambda w, i: w[:1 + i % 7] + "xqe"[i % 3] + w[1 + i % 7:],
        "two letters more": lambda w, i: w[:1 + i % 4] + "q" + w[1 + i % 4:5 + i % 3] + "x" + w[5 + i % 3:],
        "one letter less": lambda w, i: w[:1 + i % 6] + w[2 + i % 6:]}

    def found(spell) -> int:
        texts = [f"{sentence(5000 + i, 40)} {spell(insults[i % 3], i)} {sentence(7000 + i, 30)}" for i in range(60)]
        return sum(machine.score(machine.margin(toxicity.read_letters(t, alphabet)[0])) >= 0.3 for t in texts)

    assert min(found(spell) for spell in spellings.values()) >= 54
    assert found(lambda w, i: "") <= 3


def test_held_out_labels_are_never_learned(spark, tmp_path):
    """Turning the held-out labels around changes no score."""
    texts = [(i, sentence(i, 40) + (" blorfgan" if i % 3 == 0 else "")) for i in range(160)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/a/documents.parquet")
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/b/documents.parquet")
    for folder in "ab":
        labels = [(i, v, v) for i in range(160) for v in [int((i % 3 == 0) != (folder == "b" and crc32(str(i).encode()) % 4 == 2))]]
        spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
    one, other = ({r.doc_id: r for r in jobs.score_toxicity(spark, f"{tmp_path}/{f}").collect()} for f in "ab")
    assert one == other
    assert all(r.held_out == (crc32(str(i).encode()) % 4 == 2) and r.predicted == int(r.score >= 0.3) == int(i % 3 == 0) for i, r in one.items())
