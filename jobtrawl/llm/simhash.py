"""Groups of near copies by SimHash fingerprints.

A fingerprint has 64 bits. Each is the majority of that bit over the hashes of all runs of
words in the text, so that texts which share most of their words differ in few bits.

Multi-index hashing finds the fingerprints that differ in at most a few bits. Each is cut into
segments. If two differ in few bits in all, they differ in very few, often none, in at
least one segment. So for each segment a table lists the fingerprints by its value, every fingerprint looks
up the values in a small Hamming ball around its own, and what it finds is compared in full.
The number of segments follows from the number of fingerprints, so that a look-up finds few.

Copies share a fingerprint, which is looked up once. Many different fingerprints
within a few bits of each other would make almost as many links as pairs. Those in
crowded tables are therefore joined first where both are one bit from the same value, which takes
a fixed number of rows each; links within a group found so far aren't listed.

Defined results: null texts and texts without words have fingerprint 0 and are linked like any other; a text
shorter than a run is one run; a group of null ids only has a null component; extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from jobtrawl.llm.text import ascii_lower, words
from jobtrawl.operators.components import connected_components

BITS = 64
# Fingerprints that a look-up may find by chance.
CHANCE = 8
CROWD = 32


def run_hashes(split: Column, length: int) -> Column:
    """The hashes of all runs of ``length`` words, repeats included, joined by blanks."""
    whole = F.when(F.size(split) > 0, F.array(F.xxhash64(F.array_join(split, " ")))).otherwise(F.array().cast("array<bigint>"))
    return F.when(F.size(split) < length, whole).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(split) - length),
        lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(split, i + k) for k in range(length)]))))


@F.pandas_udf(LongType())
def majority(hashes: pd.Series) -> pd.Series:
    """The bits that are set in over half of the hashes."""
    def one(found: np.ndarray) -> int:
        counts = np.zeros(BITS, dtype=np.int64)
        for at in range(0, len(found), 65536):
            part = np.ascontiguousarray(found[at:at + 65536], dtype=np.int64)
            counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        return np.packbits(2 * counts > len(found)).view(np.int64)[0]

    return pd.Series([one(h) for h in hashes], dtype="int64")


def fingerprint(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, fingerprint)`` per document."""
    split = docs.select("doc_id", words(ascii_lower(F.col("text"))).alias("split"))
    return split.select("doc_id", majority(run_hashes(F.col("split"), length)).alias("fingerprint"))


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _ball(places: list[int], radius: int) -> list[int]:
    """What to flip to reach each value within ``radius``, which is 0 or 1."""
    return [0] + ([1 << p for p in places] if radius else [])


def segments(fingerprints: int, most: int) -> list[tuple[list[int], int]]:
    """``(places, radius)``: the bits of each segment, and how many may differ in it.

    With ``most = count * a + b`` differing bits, one of the first ``b + 1`` segments has at most
    ``a`` of them, or one of the others at most ``a - 1``; otherwise there would be more.
    """
    count = max(most // 2, next((c for c in (4, 3, 2) if fingerprints <= CHANCE << BITS // c), 2))
    a, b = divmod(most, count)
    cuts = [BITS * i // count for i in range(count + 1)]
    radii = [a if i <= b else a - 1 for i in range(count)]
    return [(list(range(low, high)), r) for low, high, r in zip(cuts, cuts[1:], radii) if r >= 0]


def _look_up(prints: DataFrame, cut: list[tuple[list[int], int]], side: int) -> DataFrame:
    """``prints`` under each value within its share of a segment's radius. Two balls of radius 1
    meet if their centres differ in 2 bits, so the table (side 0) and the look-ups (side 1) share the radius."""
    steps = [(i, _signed(sum(1 << p for p in places)), _signed(flip)) for i, (places, radius) in enumerate(cut)
             for flip in _ball(places, (radius + side) // 2)]
    step = F.explode(F.array(*[F.struct(F.lit(i).alias("segment"), F.lit(m).cast("long").alias("mask"), F.lit(f).cast("long").alias("flip"))
                               for i, m, f in steps])).alias("step")
    return prints.select("*", step).select(*prints.columns, "step.segment", F.col("fingerprint").bitwiseAND(
        F.col("step.mask")).bitwiseXOR(F.col("step.flip")).alias("value"))


def _join_crowds(prints: DataFrame, cut: list[tuple[list[int], int]]) -> DataFrame:
    """``(u, v)`` that connect fingerprints at most 2 bits apart in crowded places of the tables."""
    exact = _look_up(prints, [(places, 0) for places, _ in cut], 0)
    crowds = exact.groupBy("segment", "value").count().where(F.col("count") > CROWD).drop("count")
    crowded = exact.join(crowds, ["segment", "value"]).select("fingerprint").distinct()
    near = F.explode(F.array(*[F.lit(_signed(f)).cast("long") for f in _ball(list(range(BITS)), 1)]))
    meeting = crowded.select("fingerprint", near.alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("at"))
    least = meeting.groupBy(F.col("at").alias("_at")).agg(F.min("fingerprint").alias("v"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return meeting.join(least, F.col("at") == F.col("_at")).where("fingerprint <> v").select(
        F.col("fingerprint").alias("u"), "v").distinct()


def link(prints: DataFrame, most: int) -> DataFrame:
    """``(node, root)`` for the distinct ``fingerprint`` values that links connect with others."""
    prints = prints.select("fingerprint").distinct().checkpoint()
    cut = segments(prints.count(), most)
    crowds = _join_crowds(prints, cut).checkpoint() if most >= 2 else prints.selectExpr("fingerprint as u", "fingerprint as v").limit(0)
    known = connected_components(crowds)
    named = prints.join(known, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("known")).checkpoint()
    table = _look_up(named, cut, 0)
    # Where a crowd is all connected, only others need to look.
    settled = table.groupBy("segment", "value").agg(
        F.min("known").alias("all"), F.max("known").alias("last"), F.count(F.lit(1)).alias("n")).where(
        (F.col("n") > CROWD) & (F.col("all") == F.col("last"))).select("segment", "value", "all")
    asked = _look_up(named, cut, 1).join(settled, ["segment", "value"], "left").where(~F.col("known").eqNullSafe(F.col("all")))
    a, b = asked.alias("a"), table.alias("b")
    links = a.join(b, (F.col("a.segment") == F.col("b.segment")) & (F.col("a.value") == F.col("b.value"))
                   & (F.col("a.known") < F.col("b.known"))
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= most))
    found = links.select(F.col("a.known").alias("u"), F.col("b.known").alias("v")).distinct()
    return connected_components(crowds.union(found))


def label_components(docs: DataFrame, length: int = 5, most: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document: the fingerprint as a long, and the smallest
    ``doc_id`` that links of at most ``most`` differing bits reach."""
    signed = fingerprint(docs, length).checkpoint()
    roots = link(signed, most).select(F.col("node").alias("_node"), "root")
    grouped = signed.join(roots, F.col("fingerprint") == F.col("_node"), "left").select(
        "doc_id", "fingerprint", F.coalesce("root", "fingerprint").alias("root"))
    least = grouped.groupBy(F.col("root").alias("_root")).agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, F.col("root") == F.col("_root")).select("doc_id", "fingerprint", "component_id")
