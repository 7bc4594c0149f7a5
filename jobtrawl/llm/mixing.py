"""Mix sources to target numbers of words by entropy balancing.

Each document gets a rate, the expected number of times the mix repeats it.
Among all rates that meet a source's target, entropy balancing takes those
closest (in relative entropy) to one copy each. Their form is known:
``min(MOST_COPIES, exp(dual * size / mean size))``, with one dual number per source.
The duals solve a convex problem, by Newton steps that all sources take at
once over a histogram of sizes; no step reads the documents again.

Rates become whole copies by systematic rounding along the sizes of a source:
each document gets its rate rounded up or down, and the words taken miss the
target by about the size of a single document at most.

Defined results: a null source is a source of its own, ordered last; documents
without words keep one copy and take no words; repeated rows are documents in
their own right; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrawl.llm.numbering import number_rows
from jobtrawl.llm.text import text_key, words

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
MOST_STEPS = 80
CLOSE_ENOUGH = 1e-7
OFFSETS = 32


def source_targets(histogram: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(of, source_size, source_docs, target)`` per source ``of``: all words shared out by weight.

    Sources in code point order take the weights in turn. No target exceeds
    ``MOST_COPIES`` times its source; what is cut off goes to the others by
    weight. With sources ordered by size per weight, the cut ones come first,
    so running sums find the common level of the rest.
    """
    sizes = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("docs")).alias("source_size"), F.sum("docs").alias("source_docs"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank, F.lit(len(weights))).cast("int") + 1))
    room = weighed.withColumn("room", F.col("source_size") * float(MOST_COPIES))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    levels = room.select(
        "*", ((F.sum("source_size").over(everything)
               - F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))).alias("level"))
    common = F.min(F.when(F.col("level") * F.col("weight") <= F.col("room"),
                          F.struct(F.col("room") / F.col("weight"), F.col("level").alias("level")))).over(everything)
    return levels.select(F.col("source").alias("of"), "source_size", "source_docs", F.least(
        "room", F.coalesce(common["level"] * F.col("weight"), "room")).alias("target"))


def _same_source():
    return F.col("source").eqNullSafe(F.col("of"))


def _rate():
    return F.when(F.col("full"), F.lit(float(MOST_COPIES))).otherwise(F.least(
        F.lit(float(MOST_COPIES)), F.exp(F.least(F.col("dual") * F.col("size") / F.col("mean"), F.lit(50.0)))))


def solve_duals(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``mean``, ``full`` and the ``dual`` at which the expected
    words equal the target. ``full`` sources take ``MOST_COPIES`` of everything.

    A step that leaves the interval known to hold the solution, or that meets a
    flat spot, halves the interval instead, so every source converges.
    """
    duals = targets.select(
        "*", (F.col("source_size") / F.col("source_docs")).alias("mean"),
        (F.col("target") >= F.col("source_size") * (MOST_COPIES - 1e-9)).alias("full"),
        F.lit(0.0).alias("dual"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high")).checkpoint()
    words = F.col("size") * F.col("docs") * _rate()
    for _ in range(MOST_STEPS):
        sums = histogram.join(duals, _same_source()).groupBy(F.col("of").alias("_of")).agg(
            F.sum(words).alias("words"),
            F.sum(F.when(_rate() < MOST_COPIES, words * F.col("size") / F.col("mean")).otherwise(0.0)).alias("slope"))
        over = F.col("words") - F.col("target")
        near = duals.join(sums, F.col("of").eqNullSafe(F.col("_of"))).select(
            *duals.columns, "slope", over.alias("over"),
            (F.col("full") | (F.abs(over) <= CLOSE_ENOUGH * F.col("target"))).alias("done"))
        bounds = near.withColumn("low", F.when(F.col("over") < 0, F.col("dual")).otherwise(F.col("low"))).withColumn(
            "high", F.when(F.col("over") > 0, F.col("dual")).otherwise(F.col("high")))
        newton = F.when(F.col("slope") > 0, F.col("dual") - F.col("over") / F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        moved = bounds.withColumn("dual", F.when(F.col("done"), F.col("dual")).when(inside, newton).otherwise(
            (F.col("low") + F.col("high")) / 2)).checkpoint()
        duals = moved.select(*duals.columns)
        if moved.where(~F.col("done")).isEmpty():
            break
    return duals


def copies_by_size(histogram: DataFrame, duals: DataFrame) -> DataFrame:
    """``(source, size, docs, copies, source_size, target)``: copies that all
    documents of one source and size get together.

    Copies are the whole numbers that a running sum of rates passes. Where the
    sum starts is free: of ``OFFSETS`` starts, each source takes the one whose
    words come nearest its target.
    """
    rated = histogram.join(duals, _same_source()).select(
        "source", "size", "docs", "source_size", "target", (_rate() * F.col("docs")).alias("expected"))
    along = Window.partitionBy("source").orderBy("size")
    summed = rated.withColumn("end", F.sum("expected").over(along)).withColumn(
        "start", F.lag("end", 1, 0.0).over(along))
    tried = summed.withColumn("offset", F.explode(F.array(*[F.lit(i / OFFSETS) for i in range(OFFSETS)]))).withColumn(
        "copies", F.least(F.floor(F.col("end") + F.col("offset")) - F.floor(F.col("start") + F.col("offset")),
                          F.col("docs") * MOST_COPIES))
    best = tried.groupBy(F.col("source").alias("of"), "offset").agg(
        F.abs(F.sum(F.col("copies") * F.col("size")) - F.first("target")).alias("miss")).groupBy("of").agg(
        F.min(F.struct("miss", "offset"))["offset"].alias("best"))
    return tried.join(best, _same_source() & (F.col("offset") == F.col("best"))).select(
        "source", "size", "docs", "copies", "source_size", "target")


def mix(docs: DataFrame, order: list[str], weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``.

    ``docs`` has ``source``, ``size`` (its number of words) and any other
    columns, which are carried along; ``order`` names those that tell documents
    apart. Documents of one source and size share their copies evenly; a hash
    of ``order`` decides who gets one more.
    """
    histogram = docs.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    shared = copies_by_size(histogram, solve_duals(histogram, source_targets(histogram, weights))).select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), "source_size", "target",
        F.floor(F.col("copies") / F.col("docs")).alias("_each"), F.pmod("copies", "docs").alias("_more")).checkpoint()
    numbered = number_rows(docs, ["source", "size"], order, "_number")
    return numbered.join(shared, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))).select(
        *docs.columns, "source_size", "target",
        (F.col("_each") + F.when(F.col("_number") < F.col("_more"), 1).otherwise(0)).alias("copies"))


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    sized = docs.select(F.struct("*").alias("row")).select(
        "row", "row.source", "row.doc_id", text_key(F.col("row.text")).alias("key"),
        F.size(words(F.col("row.text"))).cast("long").alias("size"))
    taken = mix(sized, ["doc_id", "key"], weights).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
