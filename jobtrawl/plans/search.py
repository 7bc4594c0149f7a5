"""The crawl plan: which searches to run and which page URLs they page through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrawl.sources.tables import read_table

SEARCH_BASE_URL = "https://www.jobboard.example/jobs/api/seeMoreJobPostings/search"

# Page offsets of one search: 0, 25, ..., 975 (40 pages).
PAGE_STEP = 25
PAGE_STOP = 1000


def search_plan(keywords: DataFrame, locations: DataFrame, base_url: str = SEARCH_BASE_URL) -> DataFrame:
    """Every keyword crossed with every location, keyword-major:
    ``search_idx = keyword_pos * n_locations + location_pos``. Keywords and
    locations go into the URL exactly as stored (already URL-encoded).

    Both lists are configuration, so every pair is wanted."""
    n_loc = locations.count()
    pairs = keywords.select("keyword_pos", "keyword").crossJoin(locations.select("location_pos", "location"))
    return pairs.select(
        (F.col("keyword_pos") * n_loc + F.col("location_pos")).cast("int").alias("search_idx"),
        "keyword", "location",
        F.concat(F.lit(base_url + "?keywords="), "keyword", F.lit("&location="), "location",
                 F.lit("&start=")).alias("url_prefix"))


def search_plan_slice(plan: DataFrame, start: int, stop: int) -> DataFrame:
    """Half-open slice ``[start, stop)`` of the plan by position."""
    return plan.where((F.col("search_idx") >= start) & (F.col("search_idx") < stop))


def page_offsets(plan: DataFrame, step: int = PAGE_STEP, stop: int = PAGE_STOP) -> DataFrame:
    """One row per search page: offsets 0, step, ... below ``stop``."""
    pages = plan.select("search_idx", "url_prefix",
                        F.explode(F.sequence(F.lit(0), F.lit(stop - 1), F.lit(step))).alias("start"))
    return pages.select("search_idx", F.col("start").cast("int").alias("start"),
                        F.concat("url_prefix", F.col("start").cast("string")).alias("url"))


def read_search_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_plan(read_table(spark, tables_dir, "search_keywords"),
                       read_table(spark, tables_dir, "search_locations"))


SEARCH_PLAN_SQL = f"""
SELECT (k.keyword_pos * (SELECT count(*) FROM search_locations) + l.location_pos)::INT AS search_idx,
       k.keyword, l.location,
       '{SEARCH_BASE_URL}?keywords=' || k.keyword || '&location=' || l.location || '&start=' AS url_prefix
FROM search_keywords k, search_locations l
"""

# The crawl run of the plan's positions 11 to 14.
RUN_SLICE = (11, 15)


def search_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40 page URLs of each search in the plan slice [11, 15)."""
    return page_offsets(search_plan_slice(read_search_plan(spark, tables_dir), *RUN_SLICE))


SEARCH_PAGE_URLS_SQL = f"""
WITH plan AS ({SEARCH_PLAN_SQL})
SELECT search_idx, s::INT AS start, url_prefix || CAST(s AS VARCHAR) AS url
FROM plan, range(0, 1000, 25) r(s) WHERE search_idx >= 11 AND search_idx < 15
"""
