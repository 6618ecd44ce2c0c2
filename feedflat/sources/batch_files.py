"""Selecting landed files into daily batches by their names.

A landed file belongs to batch date D when its name is letters, an
underscore, then the eight digits D, then anything. Names that break the rule
are never picked up by any batch and are reported instead.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflat.sources.feed import latest_file_landings

# Naming rule: ASCII letters, '_', the eight-digit batch date, then anything.
BATCH_NAME_PATTERN = r"^[a-zA-Z]*_([0-9]{8})"


def batch_date_of(file_name):
    """The batch date a file name selects, or null when it breaks the rule."""
    return F.when(file_name.rlike(BATCH_NAME_PATTERN), F.regexp_extract(file_name, BATCH_NAME_PATTERN, 1))


def current_record_counts(current_records: DataFrame) -> DataFrame:
    """Number of current records per file (``file_name``, ``records``)."""
    return current_records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))


def _with_counts(files: DataFrame, counts: DataFrame) -> DataFrame:
    joined = files.join(counts, "file_name", "left")
    return joined.withColumn("records", F.coalesce(F.col("records"), F.lit(0)).cast("bigint"))


def batch_file_scan(feed_files: DataFrame, current_records: DataFrame) -> DataFrame:
    """For every batch date, the landed files its name rule selects, with the
    current landing's time and source system and the file's current record count."""
    files = latest_file_landings(feed_files).withColumn("batch_date", batch_date_of(F.col("file_name")))
    files = files.where(F.col("batch_date").isNotNull())
    out = _with_counts(files, current_record_counts(current_records))
    return out.select("batch_date", "file_name", "landed_at", "src_sys", "records")


def unmatched_landing_files(feed_files: DataFrame, current_records: DataFrame) -> DataFrame:
    """Landed files whose names break the naming rule: reported, not processed."""
    files = latest_file_landings(feed_files).where(batch_date_of(F.col("file_name")).isNull())
    out = _with_counts(files, current_record_counts(current_records))
    return out.select("file_name", "landed_at", "src_sys", F.col("landings").cast("bigint"), "records")


def _checked_date(batch_date: str) -> str:
    if not re.fullmatch(r"[0-9]{8}", batch_date):
        raise ValueError(f"batch date must be eight digits, got {batch_date!r}")
    return batch_date


def landed_documents_for_batch(spark: SparkSession, landing_dir: str, batch_date: str) -> DataFrame:
    """Parsed events of the documents in ``landing_dir`` that one batch date
    selects by name, whatever their extension.

    The listing is pruned with a file-name glob before any file is opened;
    the exact rule (letters only before the underscore) is then applied to
    each record's file name.
    """
    from feedflat.sources.xml_documents import parse_documents

    d = _checked_date(batch_date)
    parsed = parse_documents(spark, landing_dir, path_glob=f"*_{d}*")
    name = F.regexp_extract(F.col("document"), r"([^/]*)$", 1)
    return parsed.where(name.rlike(rf"^[a-zA-Z]*_{d}"))


# Reference SQL (DuckDB) for the two file listings.
_LATEST_LANDING = """
WITH landing AS (
  SELECT file_name, landed_at, src_sys, count(*) OVER (PARTITION BY file_name) AS landings,
         row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC) AS rn
  FROM feed_files
), latest AS (SELECT file_name, landed_at, src_sys, landings FROM landing WHERE rn = 1),
current_counts AS (
  SELECT file_name, count(*) AS records FROM (
    SELECT DISTINCT e.file_name, e.record_no FROM commission_events e
    JOIN (SELECT file_name, max(landed_at) AS landed_at FROM commission_events GROUP BY file_name) l
      ON e.file_name = l.file_name AND e.landed_at = l.landed_at) GROUP BY file_name
)
"""

# Files each batch date selects by name: letters, '_', eight digits.
BATCH_FILE_SCAN_SQL = _LATEST_LANDING + """
SELECT regexp_extract(l.file_name, '^[a-zA-Z]*_([0-9]{8})', 1) AS batch_date, l.file_name, l.landed_at, l.src_sys,
       coalesce(c.records, 0)::BIGINT AS records
FROM latest l LEFT JOIN current_counts c ON l.file_name = c.file_name
WHERE regexp_matches(l.file_name, '^[a-zA-Z]*_[0-9]{8}')
"""

# Files whose names break the rule.
UNMATCHED_LANDING_FILES_SQL = _LATEST_LANDING + """
SELECT l.file_name, l.landed_at, l.src_sys, l.landings::BIGINT AS landings, coalesce(c.records, 0)::BIGINT AS records
FROM latest l LEFT JOIN current_counts c ON l.file_name = c.file_name
WHERE NOT regexp_matches(l.file_name, '^[a-zA-Z]*_[0-9]{8}')
"""
