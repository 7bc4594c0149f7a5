"""Find benchmark passages in documents with spaced seeds.

A spaced seed is a fixed mask over consecutive words: some pairs of
neighbours are hashed together, the words between may be anything. A passage with some words
exchanged therefore still shares hashes with the benchmark item. A shared
hash fixes how document and item line up; comparing them word by word along
that line tells which words of the item the document really holds. A document
leaks an item when it holds most of it, or a passage long enough to be no chance.

Short items have few places for a mask, so they get lighter masks as well. An item
shorter than ``SPAN`` is searched by one hash of all its words.

Words are runs of letters and digits, in lower case. Defined results: null
and empty texts match nothing; benchmark items under ``SPAN`` words are found
where all their words stand in a row, even if it is a single word; repeated rows
are reported alike; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrawl.llm.text import text_key

# Where the pairs start: the masks 1101100011 and 1100110011.
MASKS = ((0, 3, 8), (0, 4, 8))
SPAN = 10
# For items under SHORT_ITEM words also 11011 and 11000011. With 4 of 15 words exchanged, the
# masks above miss 41 % of the copies, all four 0.3 %.
SHORT_MASKS = ((0, 3), (0, 6))
SHORT_ITEM = 40
FOUND_SHARE = 0.6
# So many words of an item in one passage are a copy, however long the item is. Unrelated
# texts share 5 or 6.
FOUND_WORDS = 13
# Words put in or left out move the rest of a copy; up to so many, it still is one passage.
DRIFT = 5
NEIGHBOURS = 2
# Benchmark hashes are sent to every executor up to this number (about 50 MB); beyond, Spark
# shuffles both sides.
BROADCAST_ROWS = 1_000_000


def _tokens(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), "")


def _hashes(seed: tuple[int, ...] | int) -> Column:
    """The hash of a mask, or of a number of words in a row, at each word of ``w``."""
    if isinstance(seed, int):
        return F.transform("w", lambda w, i: F.xxhash64(F.lit(-seed), w, *[F.get("w", i + k) for k in range(1, seed)]))
    number = F.lit(sum(1 << start for start in seed))
    return F.transform("p", lambda p, i: F.xxhash64(number, p, *[F.get("p", i + start) for start in seed[1:]]))


def seed_hashes(texts: DataFrame, seeds: list[tuple[int, ...] | int]) -> DataFrame:
    """``(id, words, seed, at, hash)`` for each seed, by its place in the list, at each word of
    the texts ``(id, w)``. Near the end of a text, where a seed has no room, its hash stands for no full seed."""
    pairs = F.transform("w", lambda w, i: F.xxhash64(w, F.get("w", i + 1)))
    paired = texts.where(F.size("w") > 0).select("id", "w", F.size("w").alias("words"), pairs.alias("p"))
    every = paired.select("id", "words", F.posexplode(F.concat(*[_hashes(seed) for seed in seeds])).alias("n", "hash"))
    return every.select("id", "words", F.floor(F.col("n") / F.col("words")).alias("seed"),
                        F.pmod("n", "words").alias("at"), "hash")


def _has_room(seeds: list[tuple[int, ...] | int]) -> Column:
    """Whether an item is searched by this seed at this place."""
    fits = F.lit(False)
    for number, seed in enumerate(seeds):
        if isinstance(seed, int):
            sized, span = F.col("words") == seed, seed
        else:
            sized, span = F.col("words").between(SPAN, SHORT_ITEM - 1) if seed in SHORT_MASKS else F.col("words") >= SPAN, seed[-1] + 2
        fits = fits | ((F.col("seed") == number) & sized & (F.col("at") + span <= F.col("words")))
    return fits


def find_leaks(docs: DataFrame, benchmark: DataFrame, found_share: float = FOUND_SHARE) -> DataFrame:
    """``(key, item_id, words_found, item_words)``: texts that hold at least
    ``found_share`` of an item's words in place, or ``FOUND_WORDS`` of them in one
    passage. ``key`` is the text's :func:`~jobtrawl.llm.text.text_key`."""
    items = benchmark.select("item_id", _tokens(F.col("text")).alias("w")).where(
        F.size("w") > 0).distinct().checkpoint()
    short = [r.words for r in items.select(F.size("w").alias("words")).where(F.col("words") < SHORT_ITEM).distinct().collect()]
    # Documents are hashed only by the seeds that some item needs.
    seeds = [*MASKS, *(SHORT_MASKS if any(n >= SPAN for n in short) else ()), *sorted(n for n in short if n < SPAN)]
    tests = seed_hashes(items.select(F.struct("item_id", F.xxhash64("w").alias("text")).alias("id"), "w"), seeds).where(
        _has_room(seeds)).select(
        F.col("id").alias("item"), F.col("at").alias("item_at"), F.col("hash").alias("_hash")).checkpoint()
    if tests.count() <= BROADCAST_ROWS:
        tests = F.broadcast(tests)
    texts = docs.select(text_key(F.col("text")).alias("key"), "text")
    hits = (seed_hashes(texts.select(F.col("key").alias("id"), _tokens(F.col("text")).alias("w")), seeds)
            .join(tests, F.col("hash") == F.col("_hash"))
            .select(F.col("id").alias("hit_key"), "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    lined_up = hits.groupBy("hit_key", "item").agg(F.collect_set("shift").alias("shifts")).checkpoint()
    read = (texts.join(lined_up, F.col("key") == F.col("hit_key")).dropDuplicates(["key", "item"])
            .select("key", "item", "shifts", _tokens(F.col("text")).alias("d")))
    compared = read.join(items.select(F.struct("item_id", F.xxhash64("w").alias("text")).alias("of"), "w"),
                         F.col("item") == F.col("of"))
    return _verify(compared, found_share)


def _verify(compared: DataFrame, found_share: float) -> DataFrame:
    """Count the item's words that the document holds along any shift, leaving
    out words whose neighbours mostly differ: those agree by chance."""
    along = compared.select("key", "item", "w", "d", F.explode("shifts").alias("shift")).select(
        "key", "item", "shift", F.size("w").alias("item_words"), F.transform("w", lambda w, i: F.when(
            (i + F.col("shift") >= 0) & (w == F.get("d", F.greatest(i + F.col("shift"), F.lit(0)))), 1).otherwise(0)).alias("same"))
    placed = along.select("key", "item", "shift", "item_words", F.explode(F.filter(
        F.sequence(F.lit(0), F.size("same") - 1),
        lambda i: (F.get("same", i) == 1) & (F.aggregate(
            F.slice("same", F.greatest(i + 1 - NEIGHBOURS, F.lit(1)), 2 * NEIGHBOURS + 1), F.lit(0),
            lambda a, b: a + b) > F.least(F.lit(NEIGHBOURS), F.size("same") - 1)))).alias("place"))
    # Bands of shifts overlap by half, so shifts up to DRIFT apart share one; band null holds all.
    band = F.floor(F.col("shift") / DRIFT)
    counted = placed.select("key", "item", "item_words", "place", F.explode(F.array(F.lit(None), band, band + 1)).alias("band")).groupBy(
        "key", "item", "item_words", "band").agg(F.countDistinct("place").alias("n"))
    found = counted.groupBy("key", "item", "item_words").agg(
        F.max(F.when(F.col("band").isNull(), F.col("n"))).alias("words_found"),
        F.max(F.when(F.col("band").isNotNull(), F.col("n"))).alias("in_passage"))
    return found.where((F.col("words_found") >= found_share * F.col("item_words")) | (F.col("in_passage") >= FOUND_WORDS)).select(
        "key", "item.item_id", "words_found", "item_words")


def report_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, words_found, item_words)`` per leaked document and item."""
    leaks = find_leaks(docs, benchmark).select(F.col("key").alias("_key"), "item_id", "words_found", "item_words")
    named = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    return named.join(leaks, F.col("key") == F.col("_key")).select("doc_id", "item_id", "words_found", "item_words")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    leaked = find_leaks(docs, benchmark).select(F.col("key").alias("_key")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("key"))
    return keyed.join(leaked, F.col("key") == F.col("_key"), "left_anti").select("row.*")
