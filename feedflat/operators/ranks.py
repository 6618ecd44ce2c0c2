"""Ranks and shares of rows by a count, without sorting the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_share_and_rank(df: DataFrame, count: str, share: str, rank: str) -> DataFrame:
    """Add each row's part of the sum of ``count``, and 1 plus the number of rows with a larger one.

    Rows are first grouped by their count. Different counts are few: n of them
    add up to at least n²/2, so that only the square root of the total passes
    the one task that orders them.
    """
    sizes = df.groupBy(F.col(count).alias("__size")).agg(F.count(F.lit(1)).alias("__rows"))
    larger = Window.orderBy(F.desc("__size")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("__size")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum(F.col("__size") * F.col("__rows")).over(everything)
    placed = sizes.select(
        "__size",
        (F.coalesce(F.sum("__rows").over(larger), F.lit(0)) + 1).cast("bigint").alias(rank),
        F.when(total > 0, F.col("__size") / total).otherwise(F.lit(0.0)).alias(share),
    )
    return df.join(placed, df[count] == placed["__size"]).drop("__size")
