"""From raw captures to valid pages, cards and detail rows.

Plan shape: filter on ``kind``/``status`` (pushed into the Parquet scan) ->
one Python pass per page that turns HTML into a compact struct
-> everything else as Spark joins, windows and aggregates. The HTML is
parsed *before* any shuffle, so only the extracted fields, never the page
bodies, cross the network.

Windows here are partitioned by ``(run_id, url)`` (attempts of one URL) or by
``(run_id, search_idx)`` over page rows (at most one row per page offset),
so no window partition grows with the size of the crawl.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrawl import schemas
from jobtrawl.functions import html as H
from jobtrawl.functions import links as L

VALID_DETAIL_PAGE_KEY = "d_jobs_guest_details"
CRITERIA_LABELS = {
    "seniority": "Seniority level",
    "employment_type": "Employment type",
    "job_function": "Job function",
    "industries": "Industries",
}
LIST_FIELDS = ("job_function", "industries")


def _ship_by_value() -> None:
    """Python workers may not have this package on their path; pickling the
    extraction module by value sends it with the task."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[H.__name__])


def _page_udf(function: Callable, returns: T.DataType) -> Callable[..., Column]:
    """A function of one page. Pages are large, so they go to Python a hundred at a time; an Arrow
    batch would hold 10,000 of them in memory, with all that was found on them. Spark repeats a deterministic
    function for each condition on its result, so it is told that this one is not, and parses each page once."""
    _ship_by_value()
    return F.udf(function, returnType=returns, useArrow=False).asNondeterministic()


def parse_pages(kind: str | Column, html: str | Column) -> Column:
    """Struct of extracted fields for each capture (search or detail)."""
    return _page_udf(H.parse_capture, schemas.PARSED_PAGE)(kind, html)


def page_key(html: str | Column) -> Column:
    return _page_udf(H.page_key_of, T.StringType())(html)


def item_count(html: str | Column) -> Column:
    return _page_udf(H.item_count_of, T.IntegerType())(html)


def first_valid_capture(parsed: DataFrame, valid: Column) -> DataFrame:
    """Per ``(run_id, url)``, the lowest attempt among the rows meeting ``valid``."""
    return first_per_url(parsed.where(valid))


def first_per_url(df: DataFrame) -> DataFrame:
    """Per ``(run_id, url)``, the row with the lowest attempt; exact copies
    of a capture tie and one of them is kept."""
    w = Window.partitionBy("run_id", "url").orderBy("attempt", "capture_id")
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# --------------------------------------------------------------------------
# Search pages and cards
# --------------------------------------------------------------------------

def valid_search_pages(captures: DataFrame, search_filter: Column | None = None) -> DataFrame:
    """The valid capture of each search URL (lowest attempt with status 200),
    parsed: ``run_id, url, search_idx, start, capture_id, n_items, cards``."""
    rows = captures.where((F.col("kind") == "search") & (F.col("status") == 200))
    if search_filter is not None:
        rows = rows.where(search_filter)
    parsed = rows.select("run_id", "url", "attempt", "capture_id", "search_idx", "start",
                         parse_pages("kind", "html").alias("p"))
    return first_per_url(parsed).select("run_id", "url", "search_idx", "start", "capture_id",
                                        F.col("p.n_items").alias("n_items"), F.col("p.cards").alias("cards"))


def pages_until_empty(pages: DataFrame) -> DataFrame:
    """Keep, per ``(run_id, search_idx)``, the pages below the first valid
    page without items (all pages when there is none), and number their cards:
    ``card_offset`` is the count of cards on earlier kept pages."""
    by_search = Window.partitionBy("run_id", "search_idx")
    with_stop = pages.withColumn(
        "empty_start", F.min(F.when(F.col("n_items") == 0, F.col("start"))).over(by_search))
    kept = with_stop.where(F.col("empty_start").isNull() | (F.col("start") < F.col("empty_start")))
    earlier = by_search.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return kept.withColumn("card_offset", F.coalesce(F.sum("n_items").over(earlier), F.lit(0)))


def cards_of_pages(kept_pages: DataFrame, host_map: dict[str, str] | None = None) -> DataFrame:
    """One typed row per card of the kept pages (schema ``schemas.CARDS``)."""
    c = kept_pages.select("run_id", "search_idx", "start", "card_offset", F.explode("cards").alias("c"))
    primary = F.coalesce(F.col("c.primary_href"), F.col("c.fallback_href"))
    return c.select(
        "run_id", "search_idx", "start",
        F.col("c.card_pos").alias("card_pos"),
        (F.col("card_offset") + F.col("c.card_pos") + 1).cast("int").alias("fid"),
        F.col("c.urn").alias("urn"),
        L.urn_to_id(F.col("c.urn")).alias("id"),
        F.try_to_date(F.col("c.date"), "yyyy-MM-dd").alias("date"),
        F.col("c.title").alias("title"),
        F.col("c.company").alias("company"),
        L.strip_url_query(F.col("c.company_href")).alias("company_link"),
        F.col("c.location").alias("location"),
        L.canonical_job_link(primary, host_map).alias("link"),
    )


def parse_search_captures(captures: DataFrame, search_filter: Column | None = None,
                          host_map: dict[str, str] | None = None) -> DataFrame:
    """Cards of the valid, kept search pages of every run."""
    return cards_of_pages(pages_until_empty(valid_search_pages(captures, search_filter)), host_map)


# --------------------------------------------------------------------------
# Detail pages
# --------------------------------------------------------------------------

def pivot_criteria(criteria: Column, labels: dict[str, str] = CRITERIA_LABELS) -> dict[str, Column]:
    """Label/value pairs as one column per known label (last repeat wins,
    absent gives NULL), computed inside the row with no shuffle."""
    return {name: _criterion(criteria, label) for name, label in labels.items()}


def _criterion(criteria: Column, label: str) -> Column:
    """Value of the last criterion with exactly this label; NULL if absent."""
    return F.try_element_at(F.filter(criteria, lambda x: x["label"] == F.lit(label)), F.lit(-1))["value"]


def valid_detail_pages(captures: DataFrame) -> DataFrame:
    """The valid capture of each detail URL: lowest attempt with status 200
    whose first page key is the job-details key. Parsed fields kept."""
    rows = captures.where((F.col("kind") == "detail") & (F.col("status") == 200))
    parsed = rows.select("run_id", "url", "attempt", "capture_id",
                                            parse_pages("kind", "html").alias("p"))
    return first_valid_capture(parsed, F.col("p.page_key") == VALID_DETAIL_PAGE_KEY)


def detail_rows(valid_details: DataFrame) -> DataFrame:
    """Detail rows (schema ``schemas.DETAILS``) from parsed valid captures."""
    crit = F.col("p.criteria")
    out = pivot_criteria(crit)
    for name in LIST_FIELDS:
        out[name] = L.split_list_field(out[name])
    return valid_details.select(
        "run_id", F.col("url").alias("link"),
        F.when(F.col("p.has_content"), F.col("p.description")).alias("description"),
        *[out[n].alias(n) for n in ("seniority", "employment_type", "job_function", "industries")])


def parse_detail_captures(captures: DataFrame) -> DataFrame:
    return detail_rows(valid_detail_pages(captures))


def criteria_labels(valid_details: DataFrame) -> DataFrame:
    """Per criteria label on valid detail pages: pages having it, total
    occurrences, and whether it is one of the labels the loader reads."""
    items = valid_details.select("run_id", "url", F.explode("p.criteria").alias("c"))
    return items.groupBy(F.col("c.label").alias("label")).agg(
        F.count_distinct("run_id", "url").alias("pages"),
        F.count(F.lit(1)).alias("occurrences"),
    ).withColumn("known", F.coalesce(F.col("label").isin(list(CRITERIA_LABELS.values())), F.lit(False)))


# --------------------------------------------------------------------------
# Capture validity, retries and quarantine
# --------------------------------------------------------------------------

def capture_validity(captures: DataFrame) -> DataFrame:
    """One row per distinct capture with ``copies`` and ``usable``.

    Only detail pages with status 200 need their page key, which a scanner
    reads from the head of the page without building a tree."""
    rows = captures.select(
        "capture_id", "run_id", "kind", "url", "attempt", "status",
        page_key(F.when((F.col("kind") == "detail") & (F.col("status") == 200), F.col("html"))).alias("page_key"))
    per_capture = rows.groupBy("capture_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        *[F.first(c).alias(c) for c in ("run_id", "kind", "url", "attempt", "status", "page_key")])
    usable = (F.col("status") == 200) & (
        (F.col("kind") != "detail") | F.coalesce(F.col("page_key") == VALID_DETAIL_PAGE_KEY, F.lit(False)))
    return per_capture.withColumn("usable", usable)


def quarantine(validity: DataFrame) -> DataFrame:
    """Captures that are not the usable page of their URL, with the reason."""
    first_usable = F.min(F.when(F.col("usable"), F.col("attempt"))).over(Window.partitionBy("run_id", "url"))
    reason = (F.when(F.col("status") != 200, "bad_status")
              .when((F.col("kind") == "detail") & ~F.col("usable"), "wrong_page_key")
              .when(F.col("attempt") > F.col("_first"), "not_first"))
    return (validity.withColumn("_first", first_usable).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("capture_id", "run_id", "kind", "url", "attempt", "status", "reason", "copies"))


def retry_stats(validity: DataFrame) -> DataFrame:
    """Per ``(run_id, kind)``: URLs, attempts, failed attempts, URLs never
    valid and the highest attempt number."""
    attempts = validity.groupBy("run_id", "kind", "url", "attempt").agg(F.max("usable").alias("ok"))
    per_url = attempts.groupBy("run_id", "kind", "url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(~F.col("ok"), True)).alias("failed"),
        F.max("ok").alias("ever_ok"),
        F.max("attempt").alias("max_attempt"))
    return per_url.groupBy("run_id", "kind").agg(
        F.count(F.lit(1)).alias("urls"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count(F.when(~F.col("ever_ok"), True)).alias("never_valid"),
        F.max("max_attempt").cast("int").alias("max_attempt"))


def run_days(captures: DataFrame) -> DataFrame:
    """``(run_id, run_day)``: the UTC date of each run's earliest capture."""
    return captures.groupBy("run_id").agg(F.date_from_unix_date(
        F.floor(F.unix_seconds(F.min("fetched_at")) / 86400).cast("int")).alias("run_day"))


def search_depth(captures: DataFrame) -> DataFrame:
    """Per ``(run_id, search_idx)`` with any search capture: valid pages, the
    first empty offset, kept and ignored pages, and cards on kept pages."""
    searches = (captures.where(F.col("kind") == "search").groupBy("run_id", "search_idx")
                .agg(F.count(F.lit(1)).alias("_n")).drop("_n"))
    valid = first_per_url(
        captures.where((F.col("kind") == "search") & (F.col("status") == 200))
        .select("run_id", "url", "attempt", "capture_id", "search_idx", "start", item_count("html").alias("n_items")))
    per = valid.groupBy("run_id", "search_idx").agg(
        F.count_distinct("start").cast("int").alias("valid_pages"),
        F.min(F.when(F.col("n_items") == 0, F.col("start"))).alias("empty_start"),
        F.collect_list(F.struct("start", "n_items")).alias("_pages"))
    kept = F.filter("_pages", lambda p: F.col("empty_start").isNull() | (p["start"] < F.col("empty_start")))
    ignored = F.filter("_pages", lambda p: p["start"] > F.col("empty_start"))
    per = per.select(
        "run_id", "search_idx", "valid_pages", "empty_start",
        F.size(kept).cast("int").alias("kept_pages"),
        F.size(ignored).cast("int").alias("ignored_pages"),
        F.aggregate(kept, F.lit(0).cast("bigint"), lambda acc, p: acc + p["n_items"]).alias("cards"))
    return searches.join(per, ["run_id", "search_idx"], "left").select(
        "run_id", "search_idx",
        F.coalesce("valid_pages", F.lit(0)).alias("valid_pages"), "empty_start",
        F.coalesce("kept_pages", F.lit(0)).alias("kept_pages"),
        F.coalesce("ignored_pages", F.lit(0)).alias("ignored_pages"),
        F.coalesce("cards", F.lit(0).cast("bigint")).alias("cards"))
