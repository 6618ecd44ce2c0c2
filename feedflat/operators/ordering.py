"""Document order with gapless row numbers, computed without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflat.session import shared_dir

# monotonically_increasing_id puts the partition index above this bit.
_PARTITION_SHIFT = 33


def source_order(df: DataFrame, keys: Sequence[str], name: str = "row_num", partitions: int | None = None) -> DataFrame:
    """Rows of ``df`` in ascending ``keys`` order, numbered 1..n with no gaps.

    The keys must identify rows. The rows are checkpointed first: finding the
    ranges reads them once more, and ``df`` may be costly to compute. They are
    then range-partitioned on the keys and sorted inside each partition (the distributed sort), then
    checkpointed so the partition layout is fixed. Each row's number is its
    position inside its partition plus the row count of all earlier
    partitions; those counts form a table with one row per partition, small
    enough to broadcast whatever the data size. The result keeps the sorted
    layout, so reading it partition by partition follows the numbering.
    """
    keys = list(keys)
    shared_dir(df.sparkSession)  # checkpoints need the shared folder
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.checkpoint(eager=True)
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _PARTITION_SHIFT) - 1)))
        .checkpoint(eager=True)
    )
    sizes = placed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, subset=["__offset"])
    numbered = placed.join(F.broadcast(offsets), "__pid").withColumn(
        name, (F.col("__offset") + F.col("__pos") + 1).cast("bigint")
    )
    return numbered.drop("__pid", "__pos", "__offset").sortWithinPartitions(name)
