"""The difference between two states of a table, and how to apply it elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``(change, changed_columns, ...)``: one row per row of either table that the other one lacks or has otherwise.

    Rows are matched by ``key``, which must be unique in each table and not null. The columns are those of
    ``after``; their values are the new ones, or for removed rows the old ones. Nulls equal each other."""
    columns = after.columns
    old = before.select(F.col(key).alias("_key"), F.struct(*columns).alias("old"))
    new = after.select(F.col(key), F.struct(*columns).alias("new"))
    both = new.join(old, F.col(key) == F.col("_key"), "full_outer")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns)]))
    change = F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED).when(F.size(differ) > 0, CHANGED)
    found = both.select(change.alias("change"), differ.alias("differ"), F.coalesce("new", "old").alias("row")).where("change is not null")
    return found.select("change", F.when(F.col("change") == CHANGED, F.col("differ")).alias("changed_columns"), "row.*")


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """A copy of the earlier state brought up to date."""
    kept = table.join(changes.select(key), key, "left_anti").select(*table.columns)
    return kept.unionByName(changes.where(F.col("change") != REMOVED).select(*table.columns))
