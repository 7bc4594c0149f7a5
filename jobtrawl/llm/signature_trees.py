"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

Signature trees find the links. The leaves of a tree hold a few documents, each with a
bitmap of its hashed shingles and its set's size; a node above combines the
bitmaps below by OR and keeps the range of sizes. Two nodes are compared
before their children are: the bits they share bound the overlap that any two documents
below can have, and if that is too little for the threshold, or the sizes are too
far apart, no pair below is looked at. What is left is compared exactly.

There is one tree per family, not one for the whole corpus, since comparing
unlike documents is a waste however fast. Families are the components of
documents that agree in any band of a min-hash signature. The number of bands follows from
the threshold, so that a linked pair is in one family but for odds of ``MISS``.

Groups need no list of all links: two documents known to be connected are not
compared again, so thousands of near copies cost about one comparison each.
Documents of equal sets count as one.

A family too large for one task is cut along set sizes into blocks, the nodes above its
trees. A block compares itself with the next one, which connects any number of
near copies. Of the other pairs of blocks, those whose sizes are too far apart, or that are
connected by now, are passed over before any set is moved, and so are the documents that
agree in a band only with documents they are connected to. (A bitmap of a whole block would have every
bit set, so blocks have none.) Many unlike documents of one size in one family remain the
costly case.

Defined results: null texts and texts without words have an empty set and are linked with
nothing; a text shorter than a shingle is one shingle; rows that repeat an id are
told apart by their texts. Extra columns are carried along by :func:`keep_first`.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrawl.llm.text import ascii_lower, text_key, words
from jobtrawl.operators.components import connected_components

BAND_ROWS = 4
MISS = 1e-12
BLOCK_SHINGLES = 1_500_000
BITS = 4096
LEAF = 32


def with_sets(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with ``shingles``: the sorted 64-bit hashes of all distinct runs of ``length`` words."""
    split = docs.withColumn("_w", words(ascii_lower(F.col("text"))))
    runs = F.transform(F.sequence(F.lit(0), F.size("_w") - length),
                       lambda i: F.xxhash64(*[F.get("_w", i + k) for k in range(length)]))
    return split.withColumn("shingles", F.when(F.size("_w") == 0, F.array().cast("array<bigint>")).when(
        F.size("_w") < length, F.array(F.xxhash64("_w"))).otherwise(F.sort_array(F.array_distinct(runs)))).drop("_w")


def sign(sets: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, key, n, same, bands)``: ``same`` stands for the whole set, and
    each of ``bands`` for ``BAND_ROWS`` min-hashes."""
    agree = (percent / 100) ** BAND_ROWS
    bands = math.ceil(math.log(MISS) / math.log(1 - agree))
    odd = np.random.default_rng(1).integers(0, 2 ** 63, size=(2, bands * BAND_ROWS), dtype=np.uint64) * 2 + 1

    def hashed(shingles: np.ndarray) -> np.ndarray:
        lowest = np.full(bands * BAND_ROWS, 2 ** 64 - 1, dtype=np.uint64)
        for at in range(0, len(shingles), 1024):
            part = shingles[at:at + 1024].astype(np.int64).view(np.uint64)
            np.minimum(lowest, ((part ^ odd[1][:, None]) * odd[0][:, None]).min(axis=1), out=lowest)
        mixed = np.arange(1, bands + 1, dtype=np.uint64)
        for row in lowest.reshape(bands, BAND_ROWS).T:
            mixed = (mixed ^ row) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed.view(np.int64)

    @F.pandas_udf("array<long>")
    def run(sets: pd.Series) -> pd.Series:
        return pd.Series([hashed(s) if len(s) else np.zeros(0, dtype=np.int64) for s in sets], dtype=object)

    return sets.select("doc_id", "key.hash", "key.crc", F.size("shingles").cast("long").alias("n"),
                       F.xxhash64("shingles").alias("same"), run("shingles").alias("bands"))


class Tree:
    """A signature tree over sorted sets; nodes halve the documents down to ``LEAF``."""

    def __init__(self, sets: list[np.ndarray], share: float, groups: np.ndarray):
        self.sets, self.share = sets, share
        self.need = share / (1 + share)
        self.groups = groups
        self.sizes = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), BITS), dtype=bool)
        for row, s in zip(bits, sets):
            row[s & (BITS - 1)] = True
        self.maps = np.packbits(bits, axis=1).view(np.uint64)
        # Documents beyond the bits they set: several shingles may share a bit.
        self.extra = self.sizes - np.bitwise_count(self.maps).sum(axis=1, dtype=np.int64)
        self.nodes: dict[tuple[int, int], tuple] = {}

    def node(self, at: tuple[int, int]) -> tuple:
        if at not in self.nodes:
            part = slice(*at)
            self.nodes[at] = (np.bitwise_or.reduce(self.maps[part]), self.sizes[part].min(), self.sizes[part].max(),
                              self.extra[part].max())
        return self.nodes[at]

    def apart(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        """Whether no document below ``a`` can be linked with one below ``b``."""
        (map_a, low_a, high_a, extra_a), (map_b, low_b, high_b, extra_b) = self.node(a), self.node(b)
        overlap = int(np.bitwise_count(map_a & map_b).sum()) + min(extra_a, extra_b)
        return (high_a < self.share * low_b or high_b < self.share * low_a
                or overlap < self.need * (low_a + low_b) - 1e-6)

    def connected(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        first = self.groups[a[0]]
        return bool((self.groups[slice(*a)] == first).all() and (self.groups[slice(*b)] == first).all())

    def visit(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        """Connect all linked documents below two nodes, or below one given twice."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if self.connected(a, b) or (a != b and self.apart(a, b)):
                continue
            if max(a[1] - a[0], b[1] - b[0]) <= LEAF:
                self.compare(a, b)
                continue
            halves = [[(x[0], (x[0] + x[1]) // 2), ((x[0] + x[1]) // 2, x[1])] if x[1] - x[0] > LEAF else [x] for x in (a, b)]
            pairs = [(x, y) for x in halves[0] for y in halves[1] if a != b or x <= y]
            # Nodes with themselves come first: what they connect saves the others work.
            todo += sorted(pairs, key=lambda p: p[0] == p[1])

    def compare(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        rows, columns = np.arange(*a), np.arange(*b)
        both = np.bitwise_count(self.maps[rows][:, None] & self.maps[columns][None]).sum(axis=2, dtype=np.int64)
        both += np.minimum(self.extra[rows][:, None], self.extra[columns][None])
        total = self.sizes[rows][:, None] + self.sizes[columns][None]
        open_pairs = (both >= self.need * total - 1e-6) & (rows[:, None] < columns[None] if a == b else True)
        for i, j in zip(*np.nonzero(open_pairs)):
            x, y = rows[i], columns[j]
            if self.groups[x] != self.groups[y] and self.linked(self.sets[x], self.sets[y]):
                old, new = sorted((self.groups[x], self.groups[y]), reverse=True)
                self.groups[self.groups == old] = new

    def linked(self, x: np.ndarray, y: np.ndarray) -> bool:
        if len(x) > len(y):
            x, y = y, x
        at = np.searchsorted(y, x)
        shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
        # In whole numbers, so that a similarity of exactly the threshold counts.
        return 100 * shared >= round(100 * self.share) * (len(x) + len(y) - shared)


def _join_blocks(members: DataFrame, percent: int) -> DataFrame:
    """``(u, v)`` that connect linked members of each task.

    ``members`` has ``(task, family, same, known, shingles)``; those of a family with equal
    ``known`` are connected already.
    """
    def run(table: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in table.groupby("family", sort=False):
            part = part.assign(n=part["shingles"].map(len)).sort_values(["n", "same"])
            names, groups = part["same"].to_numpy(), np.unique(part["known"], return_inverse=True)[1]
            tree = Tree([np.asarray(s, dtype=np.int64) for s in part["shingles"]], percent / 100, groups)
            tree.visit((0, len(names)), (0, len(names)))
            _, first, where = np.unique(tree.groups, return_index=True, return_inverse=True)
            found.append(pd.DataFrame({"u": names, "v": names[first[where]]}))
        return pd.concat(found)

    return members.groupBy("task").applyInPandas(run, "u long, v long").where("u <> v")


def link_groups(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``(doc_id, hash, crc, n, root)`` per document: its text's key, the size of its set, and
    a number shared by all documents that links connect (null for an empty set)."""
    texts = docs.select("doc_id", text_key(F.col("text")).alias("key"), "text")
    signed = sign(with_sets(texts, length), percent).checkpoint()
    classes = signed.where("n > 0").dropDuplicates(["same"])
    # Each band's documents are tied to its smallest one.
    buckets = classes.select("same", F.explode("bands").alias("band"))
    centres = buckets.groupBy(F.col("band").alias("_band")).agg(
        F.min("same").alias("v"), F.count(F.lit(1)).alias("size")).where("size > 1")
    ties = buckets.join(centres, F.col("band") == F.col("_band")).select(F.col("same").alias("u"), "v").where("u <> v")
    families = connected_components(ties).select(F.col("node").alias("same"), F.col("root").alias("family"))

    placed = families.join(classes.select("same", "hash", "crc", "n"), "same").checkpoint()
    packs = max(1, math.ceil((placed.agg(F.sum("n")).first()[0] or 0) / BLOCK_SHINGLES))
    blocked = cut_blocks(placed).checkpoint()
    sets = with_sets(texts.join(blocked, (F.col("key.hash") == F.col("hash")) & (F.col("key.crc") == F.col("crc"))
                                ).dropDuplicates(["same"]), length).select("family", "same", "n", "blocks", "block", "shingles")

    # Small families share tasks; in large ones each block meets the one before and the one after.
    small = F.array(F.concat(F.lit("p"), F.pmod(F.xxhash64("family"), F.lit(packs))))
    meetings = F.sequence(F.greatest("block", F.lit(1)), F.least(F.col("block") + 1, F.col("blocks") - 1))
    tasks = F.when(F.col("blocks") == 1, small).otherwise(F.transform(meetings, lambda b: F.concat_ws("-", "family", b)))
    links = _join_blocks(sets.select(F.explode(tasks).alias("task"), "family", "same", F.col("same").alias("known"),
                                     "shingles"), percent).checkpoint()

    large = blocked.where("blocks > 2")
    if not large.isEmpty():
        links = links.union(_join_rest(large, buckets, sets, links, percent)).checkpoint()
    roots = connected_components(links).select(F.col("node").alias("_same"), "root")
    return signed.join(roots, F.col("same") == F.col("_same"), "left").select(
        "doc_id", "hash", "crc", "n", F.when(F.col("n") > 0, F.coalesce("root", "same")).alias("root"))


def cut_blocks(members: DataFrame) -> DataFrame:
    """``members`` with the number of ``blocks`` of their family and their own ``block``, from 0 by rising ``n``.

    Only a family's totals per size are put in order, not its documents.
    """
    rising = Window.partitionBy("family").orderBy("n")
    sizes = members.groupBy("family", "n").agg(F.sum("n").alias("weight")).withColumn("end", F.sum("weight").over(rising))
    ranges = sizes.select(F.col("family").alias("_family"), F.col("n").alias("_n"),
                          F.floor((F.col("end") - F.col("weight")) / BLOCK_SHINGLES).alias("first"),
                          F.floor((F.col("end") - 1) / BLOCK_SHINGLES).alias("last"))
    ranges = ranges.withColumn("blocks", F.max("last").over(Window.partitionBy("_family")) + 1)
    block = F.col("first") + F.pmod(F.xxhash64("same"), F.col("last") - F.col("first") + 1)
    return members.join(ranges, (F.col("family") == F.col("_family")) & (F.col("n") == F.col("_n"))).select(
        *members.columns, "blocks", block.alias("block"))


def open_pairs(members: DataFrame, percent: int) -> DataFrame:
    """``(family, a, b, low, high)``: the blocks ``a < b`` that may hold links not yet known.

    ``members`` has ``(family, block, n, known)``. Neighbours have been compared. A link needs a document of at
    least ``low`` shingles in ``a`` and one of at most ``high`` in ``b``.
    """
    blocks = members.groupBy("family", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"),
                                                    F.min("known").alias("first"), F.max("known").alias("last"))
    a, b = blocks.alias("a"), blocks.alias("b")
    near = (F.col("a.family") == F.col("b.family")) & (F.col("a.block") + 1 < F.col("b.block")) & (
        100 * F.col("a.most") >= percent * F.col("b.least"))
    return a.join(b, near).where(F.least("a.first", "b.first") < F.greatest("a.last", "b.last")).select(
        "a.family", F.col("a.block").alias("a"), F.col("b.block").alias("b"),
        F.ceil(percent * F.col("b.least") / 100).alias("low"), F.floor(100 * F.col("a.most") / percent).alias("high"))


def _join_rest(large: DataFrame, buckets: DataFrame, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """The links between blocks of a family that are no neighbours."""
    roots = connected_components(links).select(F.col("node").alias("_same"), "root")
    known = large.join(roots, F.col("same") == F.col("_same"), "left").select(
        "family", "block", "n", "same", F.coalesce("root", "same").alias("known")).checkpoint()
    # Linked documents agree in a band, so a band that holds connected documents alone has no more to give.
    banded = buckets.join(known.select("same", "known"), "same")
    mixed = banded.groupBy("band").agg(F.min("known").alias("low"), F.max("known").alias("high")).where("low < high")
    unsettled = banded.join(mixed, "band", "left_semi").select("same").distinct()
    members = known.join(unsettled, "same", "left_semi").checkpoint()

    pairs = open_pairs(members, percent).withColumn("task", F.concat_ws("-", "family", "a", "b"))
    sides = pairs.select(F.col("family").alias("_family"), "task", F.explode(F.array(
        F.struct(F.col("a").alias("block"), "low", F.lit(None).cast("long").alias("high")),
        F.struct(F.col("b").alias("block"), F.lit(0).cast("long").alias("low"), "high"))).alias("side"))
    wanted = members.join(sides, (F.col("family") == F.col("_family")) & (F.col("block") == F.col("side.block")) & (
        F.col("n") >= F.col("side.low")) & (F.col("n") <= F.coalesce("side.high", "n"))).select(
        F.col("same").alias("_name"), "known", "task")
    return _join_blocks(sets.join(wanted, F.col("same") == F.col("_name")).select(
        "task", "family", "same", "known", "shingles"), percent)


def label_components(docs: DataFrame, length: int = 4, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, the smallest id that links reach."""
    linked = link_groups(docs, length, percent).checkpoint()
    smallest = linked.where("root is not null").groupBy(F.col("root").alias("_root")).agg(F.min("doc_id").alias("least"))
    return linked.join(smallest, F.col("root") == F.col("_root"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, that of the smallest id, with its own columns.

    Documents with an empty set stay. Of rows that repeat both id and text, one stays.
    """
    linked = link_groups(docs, length, percent).checkpoint()
    first = linked.where("root is not null").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "hash", "crc")).alias("first"))
    kept = first.select(F.col("first.doc_id").alias("_id"), F.col("first.hash").alias("_hash"), F.col("first.crc").alias("_crc"))
    keyed = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("key"), F.size(words(F.col("text"))).alias("w"))
    chosen = keyed.where("w > 0").join(kept, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (
        F.col("key.hash") == F.col("_hash")) & (F.col("key.crc") == F.col("_crc")), "left_semi")
    once = chosen.withColumn("id", F.col("row.doc_id")).dropDuplicates(["id", "key"])
    return once.select("row.*").unionByName(keyed.where("w = 0").select("row.*"))
