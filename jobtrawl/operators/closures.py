"""When postings were taken down, from repeated crawls of the same searches.

A search that was crawled to its end and no longer shows a posting has lost it.
A posting is closed once every search that ever showed it has lost it, and open again
as soon as one shows it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrawl.functions import links as L
from jobtrawl.operators.captures import first_per_url, parse_pages

PAGE_CARDS = 25


def listed_pages(captures: DataFrame) -> DataFrame:
    """Each captured search page with the posting ids on it; ``ids`` is null for failed
    attempts. Works row by row, so it suits streams."""
    pages = captures.where((F.col("kind") == "search") & F.col("search_idx").isNotNull() & F.col("start").isNotNull())
    good = F.col("status") == 200
    parsed = pages.select("run_id", "url", "attempt", "capture_id", "search_idx", "start", good.alias("good"),
                          parse_pages("kind", F.when(good, F.col("html")).otherwise("")).alias("p"))
    return parsed.select("run_id", "url", "attempt", "capture_id", "search_idx", "start",
                         F.when(F.col("good"), F.col("p.n_items")).alias("n_items"),
                         F.when(F.col("good"), F.transform("p.cards", lambda c: L.urn_to_id(c["urn"]))).alias("ids"))


def next_complete_runs(pages: DataFrame, valid: DataFrame) -> DataFrame:
    """``(search_idx, run_id, next_run)``: the first later run that reached the search's end.

    Such a run has a valid page at every offset up to the greatest one it tried, and
    no card on the last.
    """
    tried = pages.groupBy("search_idx", "run_id").agg(F.max("start").alias("last"))
    offsets = valid.groupBy("search_idx", "run_id", "start").agg(F.max("n_items").alias("n_items"))
    on_grid = (F.col("start") >= 0) & (F.col("start") % PAGE_CARDS == 0)
    reached = tried.join(offsets, ["search_idx", "run_id"], "left").groupBy("search_idx", "run_id").agg(
        ((F.count(F.when(on_grid, 1)) == F.first("last") / PAGE_CARDS + 1)
         & (F.max(F.when(F.col("start") == F.col("last"), F.col("n_items"))) == 0)).alias("complete"))
    later = Window.partitionBy("search_idx").orderBy("run_id").rowsBetween(1, Window.unboundedFollowing)
    return reached.select("search_idx", "run_id", F.min(F.when(F.col("complete"), F.col("run_id"))).over(later).alias("next_run"))


def _valid_pages(pages: DataFrame) -> DataFrame:
    return first_per_url(pages.where(F.col("n_items").isNotNull()))


def posting_closures(pages: DataFrame) -> DataFrame:
    """``(id, first_run_id, last_run_id, closed_run_id)`` per posting on the :func:`listed_pages`."""
    valid = _valid_pages(pages)
    shown = valid.select("search_idx", "run_id", F.explode("ids").alias("id")).where("id is not null").groupBy(
        "search_idx", "id").agg(F.min("run_id").alias("first_run_id"), F.max("run_id").alias("run_id"))
    lost = shown.join(next_complete_runs(pages, valid), ["search_idx", "run_id"])
    return lost.groupBy("id").agg(
        F.min("first_run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
        F.when(F.count("next_run") == F.count(F.lit(1)), F.max("next_run")).alias("closed_run_id"))


def listing_periods(pages: DataFrame) -> DataFrame:
    """``(id, period, first_run_id, last_run_id, closed_run_id)``: the separate spans in which a posting was
    on the board, numbered from 1. The last one ends as in :func:`posting_closures`.

    Where a search shows a posting, it is online until that search's next complete run. Such
    stretches of all searches are merged where they touch or overlap."""
    valid = _valid_pages(pages)
    shown = valid.select("search_idx", "run_id", F.explode("ids").alias("id")).where("id is not null").distinct()
    stretches = shown.join(next_complete_runs(pages, valid), ["search_idx", "run_id"]).groupBy("id", "run_id").agg(
        F.when(F.count("next_run") == F.count(F.lit(1)), F.max("next_run")).alias("until"))
    by_run = Window.partitionBy("id").orderBy("run_id")
    earlier = by_run.rowsBetween(Window.unboundedPreceding, -1)
    # A search that has no later complete run keeps all that follows in the same period.
    open_before = F.coalesce(F.max(F.col("until").isNull()).over(earlier), F.lit(False))
    starts = ~open_before & F.coalesce(F.col("run_id") > F.max("until").over(earlier), F.lit(True))
    numbered = stretches.withColumn("starts", starts).withColumn("period", F.sum(F.col("starts").cast("int")).over(by_run).cast("int"))
    return numbered.groupBy("id", "period").agg(
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
        F.when(F.count("until") == F.count(F.lit(1)), F.max("until")).alias("closed_run_id"))


def survival(durations: DataFrame) -> DataFrame:
    """``(days, at_risk, closed, share_open)`` from ``(days, closed boolean)`` per posting: the Kaplan-Meier estimate
    of the share still online after so many days. Postings that are still online count as long as they were watched.

    Windows run over one row per duration, not over postings."""
    by_days = durations.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("closed"), True)).alias("closed"))
    later = Window.orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    risky = by_days.withColumn("at_risk", F.sum("n").over(later))
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return risky.withColumn("share_open", F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far)).where(
        "closed > 0").select("days", "at_risk", "closed", "share_open")
