"""Aggregations over postings: word frequencies, profiles and shares.

Word counts plan as scan -> generate -> partial hash aggregate -> shuffle ->
final aggregate -> sort. The map-side partial aggregate absorbs the skew of
very common tokens (the empty token, 'the', 'en'), so no key ever sends more
than one row per map task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrawl.functions import text as X
from jobtrawl.operators import filters


def title_tokens(df: DataFrame, col: str = "title") -> DataFrame:
    """One ``word`` row per title token (see ``text.title_words``)."""
    return df.select(F.explode(X.title_words(col)).alias("word"))


def description_tokens(df: DataFrame, col: str = "description") -> DataFrame:
    """One ``word`` row per description token (see ``text.description_words``)."""
    return df.select(F.explode(X.description_words(col)).alias("word"))


def token_counts(df: DataFrame, tokens: Column, keep_empty: bool = True) -> DataFrame:
    """``(word, cnt)``: occurrences of each token, most frequent first, ties
    by word."""
    words = df.select(F.explode(tokens).alias("word"))
    if not keep_empty:
        words = words.where(F.col("word") != "")
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc("word")))


def title_word_frequency(df: DataFrame, markers=X.ENGLISH_MARKERS, english: bool = False) -> DataFrame:
    """Title token counts over postings whose description is (``english``) or
    is not English by the marker rule; NULL descriptions are left out."""
    rows = filters.marker_language_filter(df, "description", markers, negate=not english)
    return token_counts(rows, X.title_words("title"))


def description_word_frequency(df: DataFrame, location: str | None = "netherlands") -> DataFrame:
    """Description token counts over one location's postings (all rows when
    ``location`` is None); empty tokens are counted."""
    rows = df if location is None else filters.keyword_search(df, "location", location)
    return token_counts(rows.where(F.col("description").isNotNull()), X.description_words("description"))


def title_counts(df: DataFrame) -> DataFrame:
    """``(title, cnt)`` by exact title, most frequent first, ties by title."""
    return (df.groupBy("title").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc("title")))


def distinct_postings_per_item(df: DataFrame, array_col: str, item_name: str) -> DataFrame:
    """Distinct non-NULL ids per element of an array column; NULL arrays add
    nothing."""
    items = df.select("id", F.explode(array_col).alias(item_name))
    return items.groupBy(item_name).agg(F.count_distinct("id").alias("postings"))


def criteria_value_counts(df: DataFrame, fields=("seniority", "employment_type")) -> DataFrame:
    """``(field, value, cnt)`` over the criteria columns, NULL values included;
    one scan and one shuffle for all fields."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields
    ]))
    return (df.select(pairs.alias("p")).select("p.field", "p.value")
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("cnt")))


def with_country(df: DataFrame) -> DataFrame:
    return df.withColumn("country", X.country_of("location"))


def share_by_country(df: DataFrame, predicate: Column, name: str) -> DataFrame:
    """Per country, over rows with a description: ``rows``, rows meeting
    ``predicate`` as ``name``, and their share."""
    rows = with_country(df.where(F.col("description").isNotNull()))
    agg = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(predicate, True)).alias(name),
    )
    return agg.withColumn("share", F.col(name).cast("double") / F.col("rows"))
