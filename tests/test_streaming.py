"""Streams over landed files: same answer as the batch jobs, across a restart
and a file landing a second time."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from feedflat import jobs
from feedflat.sources import batch_files, feed
from feedflat.streaming import feed_stream as FS
from tests.test_golden_events import event, write_tables


def _norm(rows):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


def _stage(events, landings, staging, start=0):
    for i, (landed_at, file_name) in enumerate(landings, start):
        part = events.where((F.col("file_name") == file_name) & (F.col("landed_at") == landed_at))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, f"landing-{i:04d}"))


def test_status_stream_survives_restart_and_relanding(spark, tables_dir):
    events = feed.read_table(spark, tables_dir, "commission_events")
    # A second, shorter landing of the first file, made up for the test.
    first_file = sorted(r[0] for r in events.select("file_name").distinct().collect())[0]
    later = (
        events.where((F.col("file_name") == first_file) & (F.col("record_no") % 2 == 0))
        .withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 30 DAYS"))
    )
    all_events = events.unionByName(later)
    table_dir = tempfile.mkdtemp(prefix="relanded-")
    all_events.write.parquet(os.path.join(table_dir, "commission_events.parquet"))
    for name in ("feed_files", "fin_trans_val", "trx_overrides"):
        feed.read_table(spark, tables_dir, name).write.parquet(os.path.join(table_dir, f"{name}.parquet"))

    landings = sorted((r[0], r[1]) for r in all_events.select("landed_at", "file_name").distinct().collect())
    assert isinstance(landings[0][0], dt.datetime)
    work = tempfile.mkdtemp(prefix="stream-")
    staging, sink, ck = (os.path.join(work, p) for p in ("landed", "sink", "checkpoint"))
    os.makedirs(staging)
    files = feed.read_table(spark, table_dir, "feed_files")

    half = len(landings) // 2
    _stage(all_events, landings[:half], staging)
    FS.start_status_stream(FS.read_event_stream(spark, os.path.join(staging, "*")), table_dir, sink, ck).awaitTermination()
    _stage(all_events, landings[half:], staging, start=half)
    FS.start_status_stream(FS.read_event_stream(spark, os.path.join(staging, "*")), table_dir, sink, ck).awaitTermination()

    assert _norm(FS.current_rejects(spark, sink).collect()) == _norm(jobs.rejected_records(spark, table_dir).collect())
    selected = batch_files.batch_file_scan(files, feed.current_feed_records(all_events))
    counts = {(r.batch_date, r.src_sys): r for r in FS.batch_row_counts(spark, sink, selected).collect()}
    status = jobs.event_status(spark, table_dir).join(selected.select("file_name", "batch_date", "src_sys"), "file_name")
    for r in status.groupBy("batch_date", "src_sys").pivot("status", ["emitted", "skipped", "rejected"]).count().collect():
        c = counts[(r.batch_date, r.src_sys)]
        assert (c.emitted_events, c.skipped_events, c.rejected_events) == tuple(v or 0 for v in (r.emitted, r.skipped, r.rejected))


def _land(spark, path, name, file_name, day, payload):
    row = [(file_name, 1, dt.datetime(2023, 3, day), payload)]
    spark.createDataFrame(row, FS.EVENT_COLUMNS).coalesce(1).write.parquet(os.path.join(path, name))


def test_running_stream_follows_landings_and_new_files(spark):
    """A landing that emits nothing replaces an earlier one, and a file that
    the landing table gains while the stream runs is extracted. All made up."""
    tables = write_tables([event()])
    os.remove(os.path.join(tables, "feed_files.parquet"))
    files, landed = os.path.join(tables, "feed_files.parquet"), os.path.join(tables, "commission_events.parquet")
    os.remove(landed)
    first, second = "Anx_20230301.txt", "Anx_20230302.txt"
    system = "file_name string, landed_at timestamp_ntz, src_sys string"
    spark.createDataFrame([(first, dt.datetime(2023, 3, 1), "ANX")], system).write.parquet(files)
    _land(spark, landed, "a", first, 1, event())

    work = tempfile.mkdtemp(prefix="stream-")
    sink = os.path.join(work, "sink")
    stream = FS.read_event_stream(spark, os.path.join(landed, "*"))
    query = FS.start_extract_stream(stream, tables, sink, os.path.join(work, "checkpoint"), available_now=False)
    try:
        query.processAllAvailable()
        assert [r.file_name for r in FS.current_extract(spark, sink).collect()] == [first]
        more = [(first, dt.datetime(2023, 3, 2), "ANX"), (second, dt.datetime(2023, 3, 2), "ANX")]
        spark.createDataFrame(more, system).write.mode("append").parquet(files)
        _land(spark, landed, "b", first, 2, event(covers=0))
        _land(spark, landed, "c", second, 2, event())
        query.processAllAvailable()
    finally:
        query.stop()
    assert [r.file_name for r in FS.current_extract(spark, sink).collect()] == [second]


def test_a_record_that_comes_again_counts_once_without_moving_rows(spark):
    """The second micro-batch repeats a record of the first. Made up for the test."""
    sink, landed = tempfile.mkdtemp(prefix="sink-"), dt.datetime(2023, 3, 1)
    for batch, records in enumerate(([1, 2], [2, 3])):
        rows = [("a.txt", n, landed, "made-up value") for n in records]
        spark.createDataFrame(rows, "file_name string, record_no int, landed_at timestamp_ntz, wide string").write.parquet(
            f"{sink}/rows/batch_id={batch}")
        spark.createDataFrame([("a.txt", landed)], "file_name string, landed_at timestamp_ntz").write.parquet(
            f"{sink}/landings/batch_id={batch}")
    view = FS.latest_landing_view(spark, sink)
    assert sorted(r.record_no for r in view.collect()) == [1, 2, 3]
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "first(wide" not in plan
