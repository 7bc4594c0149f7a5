"""Jobs over crawl captures: parsing, the ingest audit, the incremental load
and crawl-health reports.

Parsed cards and details are written once per run and read back, so the
Python parse runs once per page however many later steps use it, and the
lineage is cut before the joins (a lost executor recomputes from the written
table, not from the HTML).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrawl.functions import patterns as P
from jobtrawl.operators import captures as C
from jobtrawl.operators import ingest as I
from jobtrawl.session import at_once, fresh_work_dir
from jobtrawl.sources.store import PostingsStore, write_once, write_table
from jobtrawl.sources.tables import read_open_positions, read_stop_patterns, read_table


def read_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "captures")


# --------------------------------------------------------------------------
# Parsing
# --------------------------------------------------------------------------

def parse_search_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per card of the valid, kept search pages, written as the
    cards table and read back."""
    work = fresh_work_dir(spark, "cards")
    return write_table(C.parse_search_captures(read_captures(spark, tables_dir)), f"{work}/cards")


def parse_detail_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid detail page with description and criteria fields,
    written as the details table and read back."""
    work = fresh_work_dir(spark, "details")
    return write_table(C.parse_detail_captures(read_captures(spark, tables_dir)), f"{work}/details")


# --------------------------------------------------------------------------
# Ingest
# --------------------------------------------------------------------------

@dataclass
class IngestResult:
    cards: DataFrame
    details: DataFrame
    audit: DataFrame
    appended: DataFrame | None


def audit(spark: SparkSession, captures: DataFrame, postings: DataFrame, stop_patterns: DataFrame,
          state_dir: str, search_filter: Column | None = None, archive: DataFrame | None = None) -> IngestResult:
    """Parse and decide every card without appending anything (the first half
    of ``ingest``; reports that need only the decisions stop here). Ids in ``archive`` count as stored."""
    cards, details, gate = at_once(
        spark,
        lambda: write_once(C.parse_search_captures(captures, search_filter), f"{state_dir}/cards"),
        lambda: write_once(C.parse_detail_captures(captures), f"{state_dir}/details"),
        lambda: P.gate_from_table("title", stop_patterns))
    stored = postings.select("id") if archive is None else postings.select("id").union(archive.select("id"))
    decided = write_once(I.audit_cards(cards, details, stored, gate), f"{state_dir}/audit")
    return IngestResult(cards, details, decided, None)


def accepted_postings(decided: IngestResult, table: DataFrame) -> DataFrame:
    """The accepted cards as postings, numbered above every row of ``table``."""
    cards = I.accepted_cards(decided.audit, decided.cards)
    after, limits = at_once(table.sparkSession, lambda: table.agg(F.max("ingest_seq")).first()[0], lambda: I.position_limits(cards))
    numbered = I.number_rows(cards, after if after is not None else 0, limits)
    return I.postings_from(I.attach_details(numbered, decided.details))


def ingest(spark: SparkSession, captures: DataFrame, store: PostingsStore, stop_patterns: DataFrame,
           state_dir: str, load_key: str, search_filter: Column | None = None,
           archive: DataFrame | None = None) -> IngestResult:
    """Decide every card of ``captures`` against ``store``, and the ``archive`` of
    postings taken down if there is one, and append the accepted ones under ``load_key``.

    Steps are written below ``state_dir`` once: cards, details, then the audit,
    all before the append. Re-running with the same ``state_dir`` and
    ``load_key`` (a retried or replayed batch) reuses the stored audit instead
    of re-deciding against a table that already holds the batch, and rewrites
    the same rows into the same load partition, so nothing is added twice and
    nothing is lost."""
    table = store.read_other_loads(load_key)
    decided = audit(spark, captures, table, stop_patterns, state_dir, search_filter, archive)
    store.append(accepted_postings(decided, table), load_key)
    return IngestResult(decided.cards, decided.details, decided.audit, store.read_load(load_key))


def _ingest_job(spark: SparkSession, tables_dir: str, name: str,
                search_filter: Column | None = None) -> IngestResult:
    work = fresh_work_dir(spark, name)
    store = PostingsStore(spark, f"{work}/open_positions", base=read_open_positions(spark, tables_dir))
    return ingest(spark, read_captures(spark, tables_dir), store, read_stop_patterns(spark, tables_dir),
                  f"{work}/state", "crawl", search_filter)


def _audit_job(spark: SparkSession, tables_dir: str, name: str) -> IngestResult:
    return audit(spark, read_captures(spark, tables_dir), read_open_positions(spark, tables_dir),
                 read_stop_patterns(spark, tables_dir), f"{fresh_work_dir(spark, name)}/state")


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decision per parsed card, against the table before the captures,
    written as the audit table."""
    return _audit_job(spark, tables_dir, "ingest_audit").audit


def ingest_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every accepted card with its detail page; returns the appended rows."""
    return _ingest_job(spark, tables_dir, "ingest_captures").appended


# Searches at plan positions 11 to 14: the half-open slice [11, 15).
SLICE_START, SLICE_STOP = 11, 15


def ingest_search_slice(spark: SparkSession, tables_dir: str,
                        start: int = SLICE_START, stop: int = SLICE_STOP) -> DataFrame:
    """Ingest only the searches whose plan position is in ``[start, stop)``;
    detail pages are all available."""
    in_slice = (F.col("search_idx") >= start) & (F.col("search_idx") < stop)
    return _ingest_job(spark, tables_dir, "ingest_search_slice", in_slice).appended


def search_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run and search, cards by ingest decision."""
    audit = ingest_audit(spark, tables_dir)
    counts = [F.count(F.when(F.col("decision") == d, True)).alias(d) for d in I.DECISIONS]
    return audit.groupBy("run_id", "search_idx").agg(F.count(F.lit(1)).alias("cards"), *counts).select(
        "run_id", "search_idx", "cards", "accepted", "already_stored", "title_rejected", "malformed",
        "detail_missing")


def refetch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs of each run that never got a valid capture, plus links of cards
    whose detail page is missing, with attempt count and last status."""
    caps = read_captures(spark, tables_dir)
    per_url = C.capture_validity(caps).groupBy("run_id", "kind", "url").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.max(F.struct("attempt", "status")).alias("_last"),
        F.max("usable").alias("_ok"))
    never = per_url.where(~F.col("_ok")).select("run_id", "kind", "url")
    res = _audit_job(spark, tables_dir, "refetch_queue")
    key = ["run_id", "search_idx", "start", "card_pos"]
    missing = (res.audit.where(F.col("decision") == I.DETAIL_MISSING).select(*key)
               .transform(I.at_cards, res.cards.select(*key, "link"))
               .select("run_id", F.lit("detail").alias("kind"), F.col("link").alias("url")))
    wanted = never.unionByName(missing).where(F.col("url").isNotNull()).distinct()
    return wanted.join(per_url, ["run_id", "kind", "url"], "left").select(
        "run_id", "kind", "url",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.col("_last.status").alias("last_status"))


# --------------------------------------------------------------------------
# Crawl health
# --------------------------------------------------------------------------

def capture_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture rows that are not the usable page of their URL, with the
    reason, written to their own table and read back."""
    work = fresh_work_dir(spark, "capture_quarantine")
    q = C.quarantine(C.capture_validity(read_captures(spark, tables_dir)))
    return write_table(q, f"{work}/quarantine")


def capture_retry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run and page kind: URLs, attempts, failures, URLs never valid."""
    return C.retry_stats(C.capture_validity(read_captures(spark, tables_dir)))


def search_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run and search: valid, kept and ignored pages, the first empty
    offset and the cards on kept pages."""
    return C.search_depth(read_captures(spark, tables_dir))


def detail_criteria_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Criteria labels found on valid detail pages, with page and item counts."""
    return C.criteria_labels(C.valid_detail_pages(read_captures(spark, tables_dir)))


def posting_relist_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting id seen on kept search pages: first and last run, runs,
    cards and searches."""
    cards = parse_search_captures(spark, tables_dir).where(F.col("id").isNotNull())
    return cards.groupBy("id").agg(
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
        F.count_distinct("run_id").cast("int").alias("runs"),
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct("search_idx").cast("int").alias("searches"))


STALE_AFTER_DAYS = 30


def stale_listings(spark: SparkSession, tables_dir: str, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Cards whose posting date lies more than ``days`` before their run's day
    (the UTC date of the run's earliest capture)."""
    cards = parse_search_captures(spark, tables_dir).where(F.col("id").isNotNull() & F.col("date").isNotNull())
    first = cards.groupBy("run_id", "id").agg(F.min("date").alias("date"))
    aged = first.join(C.run_days(read_captures(spark, tables_dir)), "run_id").withColumn("age_days", F.datediff("run_day", "date"))
    return aged.where(F.col("age_days") > days).select("run_id", "id", "date", "age_days")
