"""Gapless row numbers inside groups of any size.

A window over a whole group would send it to one task. Here rows are numbered
inside chunks of a group, and each chunk starts where the ones before it end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 100_000


def number_rows(rows: DataFrame, keys: list[str], order: list[str], name: str,
                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``rows`` with ``name``, counting from 0 among rows of equal ``keys``.

    Rows equal in ``order`` are interchangeable: give every column that tells
    rows apart. The order of numbers is pseudo-random but the same in each run.
    A group is dealt to chunks by a hash of ``order``, so that none exceeds
    about ``chunk_rows`` rows (apart from repeats of one row). Null keys form
    groups of their own. ``_chunk`` and ``_before`` must not be columns.
    """
    chunks = max(1, math.ceil(rows.count() / chunk_rows))
    dealt = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order, F.lit(7)), F.lit(chunks)))
    by_chunk = Window.partitionBy(*keys, "_chunk").orderBy(F.xxhash64(*order), *order)
    numbered = dealt.withColumn(name, F.row_number().over(by_chunk).cast("long") - 1)
    if chunks == 1:
        return numbered.drop("_chunk")
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys, "_chunk").count()
              .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_chunk").alias("_of"),
                      F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    same = F.col("_chunk") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (numbered.join(starts, same).withColumn(name, F.col(name) + F.col("_before"))
            .drop("_chunk", "_of", "_before", *[f"_{k}" for k in keys]))
