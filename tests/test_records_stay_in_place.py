"""Records, which are wide, are not moved between tasks when there is no need. All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedflat import jobs
from feedflat.plans.status import with_source_system
from feedflat.sources import feed
from tests.test_golden_events import event, write_tables
from tests.test_root_element import EVENT


@pytest.fixture
def nothing_is_small(spark):
    """The planner takes no table for small enough to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_are_parsed_where_they_are_read(spark, tmp_path, nothing_is_small):
    tasks = spark.sparkContext.defaultParallelism
    rows = [("a.txt", n, dt.datetime(2023, 3, 1), EVENT) for n in range(40 * tasks)]
    rows += [rows[3], rows[3], ("a.txt", None, dt.datetime(2023, 3, 1), EVENT), ("a.txt", None, dt.datetime(2023, 3, 1), EVENT)]
    events = spark.createDataFrame(rows, "file_name string, record_no int, landed_at timestamp_ntz, payload string")
    events = events.repartition(tasks).localCheckpoint()

    def places(df):
        return {(r.record_no, r.place) for r in df.select("record_no", F.spark_partition_id().alias("place")).collect()}

    parsed = feed.parse_current_records(events).where("well_formed")
    assert parsed.count() == 40 * tasks + 1
    repeated = {3, None}
    assert {p for p in places(parsed) if p[0] not in repeated} == {p for p in places(events) if p[0] not in repeated}


def test_source_systems_are_brought_to_the_records(spark, nothing_is_small):
    files = spark.createDataFrame([("a.txt", dt.datetime(2023, 3, 1), "ANX")], "file_name string, landed_at timestamp_ntz, src_sys string")
    found = with_source_system(spark.range(3).select(F.lit("a.txt").alias("file_name")), files)
    assert "SortMergeJoin" not in _plan(found)
    assert [r.src_sys for r in found.collect()] == ["ANX"] * 3


def test_corrections_are_brought_to_the_events(spark, nothing_is_small):
    extract = jobs.transaction_fund_extract(spark, write_tables([event()]))
    assert "SortMergeJoin [TRANS_SEQ_NUM" not in _plan(extract)
    assert extract.count() == 1
