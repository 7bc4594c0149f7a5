"""Jobs about what is on the job board now, and what has left it, from repeated crawls."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrawl import schemas
from jobtrawl.functions import patterns as P
from jobtrawl.functions import text as X
from jobtrawl.jobs import upkeep
from jobtrawl.operators import captures as C
from jobtrawl.operators import closures, filters, ingest
from jobtrawl.session import fresh_work_dir
from jobtrawl.sources.store import PostingsStore, write_table
from jobtrawl.sources.tables import read_open_positions, read_stop_patterns, read_table

ARCHIVE = T.StructType(schemas.OPEN_POSITIONS.fields + [T.StructField("closed_run_id", T.LongType())])


def _pages(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    return write_table(closures.listed_pages(read_table(spark, tables_dir, "recrawls")), f"{work}/pages")


def posting_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long postings stay on the board: the share still online after so many days. Those of the first
    crawl are left out, since they may have been online before."""
    seen = closures.posting_closures(_pages(spark, tables_dir, fresh_work_dir(spark, "posting_survival"))).checkpoint()
    days = C.run_days(read_table(spark, tables_dir, "recrawls"))
    start, end = (days.select(F.col("run_id").alias(run), F.col("run_day").alias(day)) for run, day in (("first_run_id", "start"), ("end_run", "end")))
    fresh = seen.where(F.col("first_run_id") > F.lit(seen.agg(F.min("first_run_id")).first()[0]))
    timed = fresh.withColumn("end_run", F.coalesce("closed_run_id", "last_run_id")).join(start, "first_run_id").join(end, "end_run")
    return closures.survival(timed.select(F.datediff("end", "start").alias("days"), F.col("closed_run_id").isNotNull().alias("closed")))


def listing_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The separate spans in which each posting was on the board."""
    return closures.listing_periods(_pages(spark, tables_dir, fresh_work_dir(spark, "listing_periods")))


def cards_with_latest_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card of the daily crawls with the detail page that was the latest one then, also when it was captured
    in an earlier run."""
    work, captures = fresh_work_dir(spark, "cards_with_latest_details"), read_table(spark, tables_dir, "recrawls")
    cards = write_table(C.parse_search_captures(captures), f"{work}/cards")
    details = write_table(C.parse_detail_captures(captures), f"{work}/details")
    return ingest.details_as_of(cards, details).select(
        "run_id", "search_idx", "start", "card_pos", "id", "link", "title", "detail_run_id", "description", "seniority",
        "employment_type", "job_function", "industries")


def archive_closed(store: PostingsStore, archive: PostingsStore, seen: DataFrame) -> None:
    """Move the postings that ``seen`` (see :func:`closures.posting_closures`) finds closed from the table to the archive.

    They are written to the archive first. If the job stops before they leave the table, the next run takes
    them out without writing them again, so no row is lost or doubled."""
    closed = seen.where("closed_run_id is not null").select("id", "closed_run_id")
    moved = ingest.skip_known_ids(store.read(), archive.read()).join(closed, "id").checkpoint()
    if not moved.isEmpty():
        archive.append(moved, f"move-{uuid.uuid4().hex[:12]}")
    table, gone = store.read(with_load_id=True), archive.read().select("id").distinct()
    if not table.join(gone, "id", "left_semi").isEmpty():
        store.replace(ingest.skip_known_ids(table, gone))


def open_archive(spark: SparkSession, root: str) -> PostingsStore:
    return PostingsStore(spark, root, ARCHIVE, base=spark.createDataFrame([], ARCHIVE))


def archive_closed_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move postings that were taken off the board into an archive, so that the table holds open ones only.
    A load that is given the archive never brings them back."""
    work = fresh_work_dir(spark, "archive_closed_postings")
    store = PostingsStore(spark, f"{work}/open_positions", base=read_open_positions(spark, tables_dir))
    archive = open_archive(spark, f"{work}/archive")
    archive_closed(store, archive, closures.posting_closures(_pages(spark, tables_dir, work)))
    return archive.read()


def shortlist(postings: DataFrame, seen: DataFrame, stop_patterns: DataFrame) -> DataFrame:
    """One row per job worth applying to: a posting of it is online, in English and passes the title lists, and no
    reviewer has rejected any. Equal company, title and description make one job."""
    online = seen.where("closed_run_id is null").select("id", F.lit(True).alias("online"))
    fits = F.coalesce(F.col("online") & P.gate_from_table("title", stop_patterns) & X.is_english("description"), F.lit(False))
    reloc = F.when(X.mentions_relocation("description") & filters.not_flagged(), X.relocation_snippet("description"))
    shown = F.struct("date", "id", "title", "company", "location", "link", reloc.alias("reloc"))
    rows = postings.join(online, "id", "left").select(
        "company", "title", F.sha2("description", 256).alias("text"), F.when(fits, shown).alias("shown"),
        filters.not_flagged().alias("kept"))
    jobs = rows.groupBy("company", "title", "text").agg(
        F.min("kept").alias("kept"), F.max("shown").alias("best"), F.array_sort(F.collect_set("shown.id")).alias("ids"))
    return jobs.where(F.col("kept") & F.col("best").isNotNull()).select(
        "best.id", "best.date", "best.title", "best.company", "best.location", "best.link", "best.reloc", "ids")


def open_job_shortlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jobs worth applying to after the week's refresh."""
    seen = closures.posting_closures(_pages(spark, tables_dir, fresh_work_dir(spark, "open_job_shortlist")))
    return shortlist(upkeep.refresh_postings(spark, tables_dir), seen, read_stop_patterns(spark, tables_dir))
