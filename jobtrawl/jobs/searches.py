"""What the crawl's searches and keywords are worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrawl.functions import patterns as P
from jobtrawl.operators import captures as C
from jobtrawl.operators.dedup import dedup_keep_first
from jobtrawl.plans.search import read_search_plan
from jobtrawl.session import fresh_work_dir
from jobtrawl.sources.store import write_table
from jobtrawl.sources.tables import read_open_positions, read_stop_patterns, read_table


def choose_searches(found: DataFrame) -> list[tuple[int, int, int]]:
    """``(step, search_idx, new_ids)``: searches that together find every id of ``found``
    ``(search_idx, id)``, each the one that adds most to those before it.

    Ids found by the same searches count as one row, so a step reads a small
    table; there are no more steps than searches in the plan."""
    by_id = found.groupBy("id").agg(F.array_sort(F.collect_set("search_idx")).alias("searches"))
    alike = by_id.groupBy("searches").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    chosen: list[tuple[int, int, int]] = []
    while True:
        done = F.array(*[F.lit(search) for _, search, _ in chosen]).cast("array<int>")
        best = (alike.where(~F.arrays_overlap("searches", done)).select(F.explode("searches").alias("search"), "n")
                .groupBy("search").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "search").first())
        if best is None:
            return chosen
        chosen.append((len(chosen) + 1, best.search, best.n))


def minimal_search_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The few searches of the daily crawls that still find every usable posting."""
    gate = P.gate_from_table("title", read_stop_patterns(spark, tables_dir))
    cards = write_table(C.parse_search_captures(read_table(spark, tables_dir, "recrawls")),
                        f"{fresh_work_dir(spark, 'minimal_search_plan')}/cards")
    usable = cards.where(F.col("search_idx").isNotNull() & F.col("id").isNotNull() & gate)
    chosen = spark.createDataFrame(choose_searches(usable.select("search_idx", "id")), "step int, search_idx int, new_ids bigint")
    so_far = F.sum("new_ids").over(Window.orderBy("step"))
    shares = chosen.withColumn("covered", so_far / F.sum("new_ids").over(Window.partitionBy()))
    plan = read_search_plan(spark, tables_dir).select("search_idx", "keyword", "location")
    return shares.join(plan, "search_idx", "left").select("step", "search_idx", "keyword", "location", "new_ids", "covered")


# One page of the board's own search.
PAGE_ROWS = 25


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    spaced = F.lower(F.regexp_replace(text, "[^\\p{L}\\p{Nd}]+", " "))
    return F.array_remove(F.split(spaced, " "), "")


def rank_by_keyword(postings: DataFrame, keywords: DataFrame, top: int = PAGE_ROWS) -> DataFrame:
    """``(keyword_pos, keyword, rank, id, title, score)``: the ``top`` postings for each keyword by BM25.

    Each text is reduced to its length and the keywords' words in it before
    anything is shuffled. Keywords are configuration, so their words fit in a plan."""
    wanted = keywords.select("keyword_pos", "keyword", F.explode(F.array_distinct(_words(F.url_decode("keyword")))).alias("word"))
    asked = sorted({r.word for r in wanted.select("word").collect()})
    words = _words(F.concat_ws(" ", "title", "description"))
    read = postings.where(F.col("id").isNotNull()).select("id", "ingest_seq", "title", words.alias("w")).select(
        "id", "ingest_seq", "title", F.size("w").alias("length"), F.filter("w", lambda w: w.isin(asked)).alias("hits"))
    texts = dedup_keep_first(read).checkpoint()
    total, mean = texts.agg(F.count(F.lit(1)), F.avg("length")).first()
    hits = texts.select("id", "title", "length", F.explode("hits").alias("word")).groupBy(
        "id", "title", "length", "word").agg(F.count(F.lit(1)).alias("f"))
    rarity = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weight = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    part = weight * F.col("f") * 2.2 / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean)))
    scored = hits.join(wanted.join(rarity, "word"), "word").groupBy("keyword_pos", "keyword", "id", "title").agg(
        F.round(F.sum(part), 6).alias("score")).where("score > 0")
    order = Window.partitionBy("keyword_pos").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "keyword_pos", "keyword", "rank", "id", "title", "score")


def rank_postings_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored postings that fit each search keyword best."""
    return rank_by_keyword(read_open_positions(spark, tables_dir), read_table(spark, tables_dir, "search_keywords"))


_WORDS_SQL = "regexp_extract_all({}, '[\\p{{L}}\\p{{Nd}}]+')"

RANK_POSTINGS_BY_KEYWORD_SQL = f"""
WITH p AS (
  SELECT id, title, {_WORDS_SQL.format("concat_ws(' ', title, description)")} AS w
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq) AS rn FROM open_positions WHERE id IS NOT NULL)
  WHERE rn = 1),
s AS (SELECT count(*) AS total, avg(len(w)) AS mean FROM p),
k AS (SELECT DISTINCT keyword_pos, keyword, lower(unnest({_WORDS_SQL.format("url_decode(keyword)")})) AS word FROM search_keywords),
t AS (SELECT id, lower(unnest(w)) AS word FROM p),
f AS (SELECT id, word, count(*) AS f FROM t WHERE word IN (SELECT word FROM k) GROUP BY id, word),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
r AS (
  SELECT keyword_pos, keyword, id, title, round(sum(
    ln(1 + (total - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(w) / mean))), 6) AS score
  FROM k JOIN f USING (word) JOIN n USING (word) JOIN p USING (id), s GROUP BY ALL)
SELECT keyword_pos, keyword, rank::INT AS rank, id, title, score
FROM (SELECT *, row_number() OVER (PARTITION BY keyword_pos ORDER BY score DESC, id) AS rank FROM r WHERE score > 0)
WHERE rank <= {PAGE_ROWS}
"""
