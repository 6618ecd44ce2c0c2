"""Jobs whose answer plain SQL can state, against that SQL run by DuckDB."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from feedflat import jobs
from feedflat.operators.lookups import LOOKUP_FILTER_SQL
from feedflat.sources.batch_files import BATCH_FILE_SCAN_SQL, UNMATCHED_LANDING_FILES_SQL
from feedflat.sources.feed import CURRENT_FEED_RECORDS_SQL

CASES = {
    "current_feed_records": CURRENT_FEED_RECORDS_SQL,
    "lookup_filter": LOOKUP_FILTER_SQL,
    "batch_file_scan": BATCH_FILE_SCAN_SQL,
    "unmatched_landing_files": UNMATCHED_LANDING_FILES_SQL,
}


def duck(tables_dir, sql):
    con = duckdb.connect()
    for name in ("commission_events", "feed_files", "fin_trans_val", "trx_overrides"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    return Counter(tuple(r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables_dir, name):
    got = Counter(tuple(r) for r in getattr(jobs, name)(spark, tables_dir).collect())
    assert got == duck(tables_dir, CASES[name])
