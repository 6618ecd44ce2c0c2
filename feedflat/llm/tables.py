"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedflat.session import new_work_dir

#: One run of ASCII white space, as Java and Python regular expressions read it.
BLANKS = r"[\x20\x09-\x0D]+"
#: One word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def release_memory() -> None:
    """Give memory that this process has freed back to the system.

    Python workers live on after a task, beside the executor's own memory; by
    themselves they keep most of what their largest batch took.
    """
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this call.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def stored(df: DataFrame, purpose: str, rows_at_once: int | None = None) -> DataFrame:
    """Write a result to the shared folder and read it back.

    This cuts the lineage with a copy that outlives any executor, and gives
    the planner the true size of the table. Tasks hold many rows in memory
    while they write or read; ``rows_at_once`` limits them where rows are large.
    """
    path = new_work_dir(df.sparkSession, purpose)
    writer = df.write if rows_at_once is None else df.write.option("parquet.block.row.count.limit", str(rows_at_once))
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
