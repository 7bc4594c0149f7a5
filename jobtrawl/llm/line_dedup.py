"""Delete passages of whole lines that an earlier document already has.

Winnowing picks the fingerprints. At each line starts a gram: the fewest lines
that hold ``GRAM_WORDS`` words. Of the grams that start within the next
``GRAM_WORDS`` words, the one with the smallest hash is a fingerprint. Both rules
look at nothing but the lines themselves, so two documents that share a run of
lines of ``2 * GRAM_WORDS`` words share a fingerprint in it, wherever it stands.

Each fingerprint is lined up with its first occurrence in the table, and the
match is extended line by line both ways. The later run is deleted; the first
one stays. Lines at the ends of a run that its first occurrence lacks stay, too, unless they
hold a fingerprint of their own. Occurrences are ordered by ``doc_id``, then by line.

Defined results: lines without words are not compared, and deleted only inside a run;
null texts stay null; rows that repeat both id and text count as one document and each keep
what that document keeps; null ids come last. Extra columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrawl.llm.text import text_key, words

GRAM_WORDS = 25


def line_table(docs: DataFrame) -> DataFrame:
    """``(doc, at, no, line, before, n)`` per line with words: its place in the text and among
    such lines, its hash, the words before it and its own."""
    # The key needs a step of its own, or it is worked out again for each line.
    parts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").distinct().select(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_key(F.col("text")).alias("key")).alias("doc"),
        "text").select("doc", F.posexplode(F.split("text", "\n")).alias("at", "text")).select(
        "doc", "at", F.xxhash64("text").alias("line"), F.size(words(F.col("text"))).cast("long").alias("n")).where("n > 0")
    earlier = Window.partitionBy("doc").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn(
        "no", F.count(F.lit(1)).over(earlier).cast("int"))


def fingerprints(lines: DataFrame, gram_words: int = GRAM_WORDS) -> DataFrame:
    """``(doc, no, gram)``: the selected grams, each at its first line."""
    ahead = Window.partitionBy("doc").orderBy("before").rangeBetween(0, gram_words - 1)
    grams = lines.select(
        "doc", "no", "before", F.xxhash64(F.collect_list("line").over(ahead)).alias("gram"),
        (F.sum("n").over(ahead) >= gram_words).alias("whole"))
    chosen = F.min(F.when(F.col("whole"), F.struct("gram", "no"))).over(ahead)
    return grams.select("doc", chosen.alias("f")).where("f is not null").select("doc", "f.no", "f.gram").distinct()


def _equal_lines(no: Column, other: Column, step: int, most: int) -> Column:
    """How many lines in a row agree, from these two on, in ``hashes`` and ``others``."""
    same = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda i: F.coalesce(
        F.get("hashes", no + step * i) == F.get("others", other + step * i), F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.lit(most)).cast("int")


def repeated_runs(docs: DataFrame, gram_words: int = GRAM_WORDS) -> DataFrame:
    """``(doc, first, last)``: runs of lines that occur earlier, as places in the text; no two overlap.

    The line hashes of two documents meet once, as arrays of eight bytes a line; texts do not.
    Each fingerprint is extended by up to ``2 * gram_words`` lines each way. A run that goes on
    has further fingerprints there, so work grows with their number alone.
    """
    lines = line_table(docs).checkpoint()
    marks = fingerprints(lines, gram_words).checkpoint()
    firsts = marks.groupBy("gram").agg(F.min(F.struct("doc", "no")).alias("one"), F.count(F.lit(1)).alias("times")).where(
        "times > 1").select(F.col("gram").alias("_gram"), "one")
    later = marks.join(firsts, F.col("gram") == F.col("_gram")).where(F.struct("doc", "no") > F.col("one")).select(
        "doc", F.col("one.doc").alias("kept_in"), F.struct("no", F.col("one.no").alias("other")).alias("mark"))
    pairs = later.groupBy("doc", "kept_in").agg(F.collect_list("mark").alias("marks"))
    hashes = lines.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("no", "line", "at"))).alias("all")).select(
        F.col("doc").alias("_doc"), F.col("all.line").alias("hashes"), F.col("all.at").alias("places"))
    own = pairs.join(hashes, F.col("doc") == F.col("_doc")).drop("_doc")
    both = own.join(hashes.select("_doc", F.col("hashes").alias("others")), F.col("kept_in") == F.col("_doc"))
    reach = 2 * gram_words
    runs = both.select("doc", F.explode(F.transform("marks", lambda m: F.struct(
        F.get("places", m.no - _equal_lines(m.no - 1, m.other - 1, -1, reach)).alias("first"),
        F.get("places", m.no + _equal_lines(m.no, m.other, 1, reach) - 1).alias("last")))).alias("run"))
    in_order = Window.partitionBy("doc").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = runs.select("doc", "run.*").withColumn("new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    numbered = apart.withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("doc", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def delete_repeats(docs: DataFrame, gram_words: int = GRAM_WORDS) -> DataFrame:
    """``(row, text, n_lines, n_deleted)``: the text without its repeated runs;
    ``row`` holds all columns of the document as it was."""
    runs = repeated_runs(docs, gram_words).groupBy(F.col("doc").alias("_doc")).agg(
        F.flatten(F.collect_list(F.sequence("first", "last"))).alias("gone"))
    keyed = docs.select(F.struct("*").alias("row"), F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_key(F.col("text")).alias("key")).alias("doc"))
    found = keyed.join(runs, (F.col("doc.key") == F.col("_doc.key")) & F.col("doc.doc_id").eqNullSafe(
        F.col("_doc.doc_id")), "left")
    lines = found.select("row", "gone", F.split("row.text", "\n").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return lines.select(
        "row", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(
            F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_deleted"))
