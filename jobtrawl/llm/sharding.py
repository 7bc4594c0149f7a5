"""Deal documents into shards of nearly equal bytes by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays in one shard. Differencing
starts with each group as a partition of its own: one shard holds it, the
others are empty. It then combines the two partitions of the largest spread again
and again, the fullest shards of one with the emptiest of the other, until one
partition is left.

A task combines at most about ``TASK_PARTS`` partitions. What the tasks leave
are again partial partitions, so further passes combine them in the same way.

Defined results: a null text has no bytes and counts as an empty one; repeated rows
belong to one group; only a group larger than a fair shard is split, since no
balance is possible with it whole. An empty table gives no rows.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrawl.llm.numbering import number_rows
from jobtrawl.llm.text import text_key

SHARDS = 40
OVERHEAD = 16
TASK_PARTS = 10_000
SPLIT_PIECES = 8


def difference(parts: np.ndarray) -> np.ndarray:
    """Combine partial partitions, given as rows of bytes per shard.

    Returns, for each row and shard, the shard of the whole that it becomes.
    """
    count, shards = parts.shape
    orders = [np.argsort(-row, kind="stable") for row in parts]
    heap = []
    for i, row in enumerate(parts):
        ranked = row[orders[i]]
        heap.append((int(ranked[-1] - ranked[0]), i, ranked - ranked[-1]))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a, full = heapq.heappop(heap)
        _, b, other = heap[0]
        joined = full + other[::-1]
        order = np.argsort(-joined, kind="stable")
        ranked = joined[order]
        heapq.heapreplace(heap, (int(ranked[-1] - ranked[0]), count + len(merges), ranked - ranked[-1]))
        merges.append((a, b, order))
    # From the last merge down: the whole's shard of each ranked shard of a node.
    place = {heap[0][1]: np.arange(shards)}
    for i in range(len(merges) - 1, -1, -1):
        a, b, order = merges[i]
        whole = np.empty(shards, dtype=np.int64)
        whole[order] = place.pop(count + i)
        place[a], place[b] = whole, whole[::-1]
    result = np.empty((count, shards), dtype=np.int64)
    for i in range(count):
        result[i, orders[i]] = place[i]
    return result


def _combine(parts: DataFrame, shards: int, task_parts: int) -> DataFrame:
    """``(part, local, above, up)``: where each part's shards go one level up.

    ``parts`` has ``(part, local, bytes)``, absent shards being empty.
    """
    tasks = max(1, math.ceil(parts.select("part").distinct().count() / task_parts))

    def run(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["part", "local"], ignore_index=True)
        rows, names = pd.factorize(table["part"])
        sums = np.zeros((len(names), shards), dtype=np.int64)
        sums[rows, table["local"]] = table["bytes"]
        to = difference(sums)
        return pd.DataFrame({"part": table["part"], "local": table["local"], "above": table["above"],
                             "up": to[rows, table["local"]], "bytes": table["bytes"]})

    return parts.withColumn("above", F.pmod(F.xxhash64("part"), F.lit(tasks))).groupBy("above").applyInPandas(
        run, "part string, local int, above long, up int, bytes long").checkpoint()


def place_groups(groups: DataFrame, shards: int, task_parts: int = TASK_PARTS) -> DataFrame:
    """``(part, shard)`` for groups ``(part, bytes)`` of distinct string names."""
    level = _combine(groups.withColumn("local", F.lit(0)), shards, task_parts)
    placed = level.select("part", F.col("above").cast("string").alias("node"), F.col("up").alias("at"))
    while level.select("above").distinct().count() > 1:
        level = _combine(level.groupBy(F.col("above").cast("string").alias("part"), F.col("up").alias("local")).agg(
            F.sum("bytes").alias("bytes")), shards, task_parts)
        step = level.select(F.col("part").alias("node"), F.col("local").alias("at"),
                            F.col("above").cast("string").alias("next"), "up")
        placed = placed.join(step, ["node", "at"]).select("part", F.col("next").alias("node"), F.col("up").alias("at"))
    return placed.select("part", F.col("at").alias("shard"))


def balance(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard``, from 0 to ``shards - 1``.

    ``docs`` has ``doc_id``, ``size`` (its bytes) and ``key`` (equal for equal texts, see
    :func:`with_keys`); other columns are carried along.
    """
    sizes = docs.groupBy("key").agg(F.sum("size").alias("bytes")).checkpoint()
    fair = max(1, (sizes.agg(F.sum("bytes")).first()[0] or 0) // shards)
    # At most as many groups as shards can exceed a fair shard, so this table is tiny.
    large = sizes.where(F.col("bytes") > fair).select(
        F.col("key").alias("_key"), F.ceil(F.col("bytes") * SPLIT_PIECES / fair).alias("_pieces"))
    named = docs.join(F.broadcast(large), F.col("key") == F.col("_key"), "left").withColumn(
        "_part", F.concat_ws("-", "key.hash", "key.crc", F.pmod(F.xxhash64("doc_id"), "_pieces")))
    groups = named.groupBy(F.col("_part").alias("part")).agg(F.sum("size").alias("bytes"))
    placed = place_groups(groups, shards)
    return named.join(placed, named._part == placed.part).select(*docs.columns, "shard")


def with_keys(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, size, key)`` per document, ``row`` holding all its columns."""
    return docs.select(F.struct("*").alias("row")).select(
        "row", "row.doc_id",
        (F.octet_length(F.coalesce("row.text", F.lit(""))) + OVERHEAD).cast("long").alias("size"),
        text_key(F.col("row.text")).alias("key"))


def number_slots(sharded: DataFrame) -> DataFrame:
    """``sharded`` with ``slot``, counting from 0 in each shard."""
    return number_rows(sharded, ["shard"], ["doc_id", "size", "key"], "slot")


def place_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the ``shard`` of each; a column of that name is replaced."""
    own = [F.col("row")[c].alias(c) for c in docs.columns if c != "shard"]
    return balance(with_keys(docs), shards).select(*own, "shard")
