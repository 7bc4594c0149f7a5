"""Settle contradicting reviews by how reliable each reviewer is.

Expectation maximisation after Dawid and Skene: how likely a posting deserves rejection follows from the votes
and from each reviewer's rates of rejecting bad and keeping good postings; the rates follow from
those likelihoods. Both are partial aggregates over the votes, so neither a busy reviewer nor a
disputed posting is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrawl.operators.flags import normalised_reviewer

ROUNDS = 20


def reviewer_votes(updates: DataFrame) -> DataFrame:
    """``(posting_id, reviewer, vote)``: each reviewer's latest decision on a posting, unless it cleared the flag."""
    latest = updates.groupBy("posting_id", normalised_reviewer().alias("reviewer")).agg(
        F.max(F.struct("decided_at", "update_id", "flagged")).alias("last"))
    return latest.select("posting_id", "reviewer", F.col("last.flagged").alias("vote")).where(
        "posting_id is not null and vote is not null")


def settle_votes(votes: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """``(posting_id, votes, rejections, probability)`` and ``(reviewer, finds_bad, keeps_good)``.

    The rates are those that the last round worked out. They start from one right and one wrong decision, so
    a reviewer with few votes is taken for neither perfect nor useless."""
    votes = votes.checkpoint()
    counts = votes.groupBy("posting_id").agg(
        F.count(F.lit(1)).cast("int").alias("votes"), F.count(F.when(F.col("vote"), True)).cast("int").alias("rejections")).checkpoint()
    likely = counts.select("posting_id", (F.col("rejections") / F.col("votes")).alias("probability"))
    bad, good = F.col("probability"), 1 - F.col("probability")
    rates = votes.sparkSession.createDataFrame([], "reviewer string, finds_bad double, keeps_good double")
    for _ in range(rounds):
        share = likely.agg(F.avg("probability")).first()[0]
        if share is None:
            break
        rates = votes.join(likely, "posting_id").groupBy("reviewer").agg(
            ((1 + F.sum(F.when(F.col("vote"), bad).otherwise(0.0))) / (2 + F.sum(bad))).alias("finds_bad"),
            ((1 + F.sum(F.when(F.col("vote"), 0.0).otherwise(good))) / (2 + F.sum(good))).alias("keeps_good"))
        # How much more likely each vote is for a good posting than for a bad one.
        ratio = F.when(F.col("vote"), F.ln((1 - F.col("keeps_good")) / F.col("finds_bad"))).otherwise(
            F.ln(F.col("keeps_good") / (1 - F.col("finds_bad"))))
        weighed = votes.join(rates.withColumnRenamed("reviewer", "_reviewer"), F.col("reviewer").eqNullSafe(F.col("_reviewer")))
        likely = weighed.groupBy("posting_id").agg(F.exp(F.sum(ratio)).alias("odds")).select(
            "posting_id", (share / (share + (1 - share) * F.col("odds"))).alias("probability")).checkpoint()
    return counts.join(likely, "posting_id"), rates
