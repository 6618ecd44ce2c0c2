"""Structured Streaming over the landed feed.

Event records arrive as a stream. The file landings, the code table and the
corrections are tables, read again for every micro-batch, so a long-running
stream sees files and codes that were added after it started. A file's row in
``feed_files`` must be there when its records arrive.

Each micro-batch is classified with the same operators as the batch job and
written to a sink folder, one sub-folder per micro-batch id, with overwrite: a
micro-batch replayed after a restart replaces its own output, so the sink never
holds repeats, and the stream's checkpoint records which input has been
processed.

The sinks are landing-versioned logs: ``rows`` holds what the micro-batches
produced and ``landings`` every landing they saw, whether or not it produced
rows. The current answer is a view that keeps, for each file, only the rows of
its latest landing, so a file landing again replaces its earlier records in
every result.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedflat.plans import extract as X
from feedflat.plans import paths as P
from feedflat.plans import status as S
from feedflat.plans.status import parsed_current_records, with_allowed_flag, with_source_system
from feedflat.operators.lookups import bounded_broadcast, lookup_filter
from feedflat.operators.nested import one_or_many
from feedflat.session import new_work_dir
from feedflat.sources.feed import parse_records, read_table

EVENT_COLUMNS = "file_name string, record_no int, landed_at timestamp_ntz, payload string"
RECORD = ["file_name", "record_no", "landed_at"]


def read_event_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Event records landing as parquet files under ``path``, oldest file first."""
    return (
        spark.readStream.schema(EVENT_COLUMNS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(path)
    )


def _screened_batch(batch: DataFrame, feed_files: DataFrame, codes: DataFrame, blocks=None) -> DataFrame:
    facts = None if blocks is None else (*P.DATE_FIELDS, "CumInterest")
    parsed = parsed_current_records(batch, blocks, facts, parse_records)
    parsed = with_source_system(parsed, feed_files)
    return with_allowed_flag(parsed, lookup_filter(codes, feed_files), codes)


def record_statuses(batch: DataFrame, feed_files: DataFrame, codes: DataFrame) -> DataFrame:
    """Status, reasons and extract row count of every record of a micro-batch;
    only the blocks the status tests read are parsed."""
    s = _screened_batch(batch, feed_files, codes, S.STATUS_BLOCKS)
    status = S.status_column()
    return s.select(
        "file_name",
        "record_no",
        "landed_at",
        F.when(F.col("well_formed"), P.TRX_NUM).alias("trx_num"),
        status.alias("status"),
        F.when(status == S.REJECTED, S.reasons_column()).alias("reasons"),
        F.when(status == S.EMITTED, one_or_many(P.ALLOCATIONS)).otherwise(F.lit(0)).cast("bigint").alias("data_rows"),
    )


def extract_rows(batch: DataFrame, feed_files: DataFrame, codes: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Extract rows of the emitted records of a micro-batch, with their landing."""
    emitted = _screened_batch(batch, feed_files, codes).where(S.is_emitted())
    return X.transaction_fund_extract(emitted, overrides, keep=["landed_at"])


def _start(stream: DataFrame, build, sink_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{sink_dir}/landings/batch_id={batch_id}"
        batch.select("file_name", "landed_at").distinct().write.mode("overwrite").parquet(path)
        # Read back and broadcast, so that the records stay in place.
        latest = bounded_broadcast(
            batch.sparkSession.read.parquet(path).groupBy("file_name").agg(F.max("landed_at").alias("landed_at")))
        current = batch.join(latest, ["file_name", "landed_at"], "left_semi")
        build(current).write.mode("overwrite").parquet(f"{sink_dir}/rows/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_status_stream(stream: DataFrame, tables_dir: str, sink_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Classify records continuously into ``sink_dir``."""
    def statuses(batch: DataFrame) -> DataFrame:
        return record_statuses(batch, *_tables_now(batch, tables_dir, "feed_files", "fin_trans_val"))

    return _start(stream, statuses, sink_dir, checkpoint_dir, available_now)


def start_extract_stream(stream: DataFrame, tables_dir: str, sink_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Produce extract rows continuously into ``sink_dir``."""
    def rows(batch: DataFrame) -> DataFrame:
        return extract_rows(batch, *_tables_now(batch, tables_dir, "feed_files", "fin_trans_val", "trx_overrides"))

    return _start(stream, rows, sink_dir, checkpoint_dir, available_now)


def _tables_now(batch: DataFrame, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(batch.sparkSession, tables_dir, name) for name in names]


def latest_landing_view(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows of a sink that belong to each file's latest landing, each record's once.

    A micro-batch holds a record once, so only a record that came again in a
    later one has rows to leave out. These are found by the records' keys alone,
    and the rows themselves, which are wide, stay where they are.
    """
    rows = spark.read.parquet(f"{sink_dir}/rows")
    latest = spark.read.parquet(f"{sink_dir}/landings").groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    again = rows.groupBy(*[F.col(c).alias(f"first_{c}") for c in RECORD]).agg(
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")).where("first_batch < last_batch")
    # Stored, so that the planner knows how few they are.
    path = new_work_dir(spark, "repeated-records")
    again.write.parquet(path)
    again = spark.read.parquet(path)
    later = reduce(and_, [F.col(c) == F.col(f"first_{c}") for c in RECORD], F.col("batch_id") > F.col("first_batch"))
    return rows.join(latest, ["file_name", "landed_at"], "left_semi").join(again, later, "left_anti").drop("batch_id")


def current_rejects(spark: SparkSession, status_sink: str) -> DataFrame:
    v = latest_landing_view(spark, status_sink)
    return v.where(F.col("status") == S.REJECTED).select("file_name", "record_no", "trx_num", "reasons")


def batch_row_counts(spark: SparkSession, status_sink: str, batch_files: DataFrame) -> DataFrame:
    """Per batch and source system: records by status and extract rows, for
    the latest landing of each file."""
    v = latest_landing_view(spark, status_sink)
    per_file = v.groupBy("file_name").agg(
        F.sum(F.when(F.col("status") == S.EMITTED, 1).otherwise(0)).alias("emitted_events"),
        F.sum(F.when(F.col("status") == S.SKIPPED, 1).otherwise(0)).alias("skipped_events"),
        F.sum(F.when(F.col("status") == S.REJECTED, 1).otherwise(0)).alias("rejected_events"),
        F.sum("data_rows").alias("data_rows"),
    )
    batches = batch_files.where(F.col("src_sys").isNotNull()).select("batch_date", "src_sys", "file_name")
    joined = batches.join(per_file, "file_name", "left")
    return joined.groupBy("batch_date", "src_sys").agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("emitted_events", "skipped_events", "rejected_events", "data_rows")
        ]
    )


def current_extract(spark: SparkSession, extract_sink: str) -> DataFrame:
    return latest_landing_view(spark, extract_sink).drop("landed_at")
