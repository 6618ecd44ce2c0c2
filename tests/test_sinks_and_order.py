"""Byte-level sink format, gapless ordering and batch publishing."""

from __future__ import annotations

import csv
import glob
import io
import os
import tempfile

from pyspark.sql import functions as F

from feedflat import jobs
from feedflat.operators.ordering import source_order
from feedflat.plans import batch
from feedflat.plans.batch import publish_batches
from feedflat.plans.extract import EXTRACT_COLUMNS, FUND_KEY
from feedflat.sinks.delimited import delimited_sink, read_delimited, read_delimited_lines


def test_delimited_bytes_match_python_csv(spark):
    # Values are made up for the test: pipes, quotes, blanks, tabs, Unicode.
    values = ['a|"b"', " x\ty ", "", None, "ünï", '"', "#hash", "plain"]
    df = spark.createDataFrame([(v, str(i)) for i, v in enumerate(values)], "A string, B string").coalesce(1)
    out = tempfile.mkdtemp(prefix="sink-")
    delimited_sink(df, out)
    (part,) = glob.glob(os.path.join(out, "part-*"))
    buf = io.StringIO()
    w = csv.writer(buf, delimiter="|", lineterminator="\r\n", quoting=csv.QUOTE_MINIMAL)
    w.writerow(["A", "B"])
    for i, v in enumerate(values):
        w.writerow(["" if v is None else v, str(i)])
    assert open(part, "rb").read() == buf.getvalue().encode("utf-8")
    lines = [r.line for r in read_delimited_lines(spark, out).collect()]
    assert lines == buf.getvalue().split("\r\n")[1:-1]


def test_every_part_file_has_a_header(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("X")).repartition(4)
    out = tempfile.mkdtemp(prefix="sink-")
    delimited_sink(df, out)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 4
    assert all(open(p, "rb").read().startswith(b"X\r\n") for p in parts)


def test_source_order_is_gapless_and_sorted(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("f"), (F.col("id") * 13 % 5000).alias("r")
    ).repartition(5)
    out = source_order(df, ["f", "r"], partitions=6).collect()
    assert [r.row_num for r in out] == list(range(1, 5001))
    assert [(r.f, r.r) for r in out] == sorted((r.f, r.r) for r in df.collect())


def test_publish_replaces_only_rerun_batches(spark, tables_dir):
    root = tempfile.mkdtemp(prefix="published-")
    first = sorted(tuple(r) for r in jobs.batch_output_sink(spark, tables_dir, root).collect())
    listing = {os.path.basename(p): sorted(os.listdir(p)) for p in glob.glob(os.path.join(root, "output_name=*"))}
    again = sorted(tuple(r) for r in jobs.batch_output_sink(spark, tables_dir, root).collect())
    assert first == again
    assert len(listing) == len(first)
    for name, files in listing.items():
        data = [f for f in files if f.startswith("part-")]
        assert data, name
    total = sum(r[3] for r in first)
    assert total == jobs.commission_extract_batch(spark, tables_dir).count()


def test_a_line_break_in_a_field_stays_in_its_row(spark):
    # Texts are made up for the test.
    rows = [("a\nb", "1"), ("a\r\n\"b\r", "\n"), ("c", "2")]
    out = tempfile.mkdtemp(prefix="sink-")
    delimited_sink(spark.createDataFrame(rows, "A string, B string"), out)
    assert sorted(tuple(r) for r in read_delimited(spark, out, ["A", "B"]).collect()) == sorted(rows)
    empty = tempfile.mkdtemp(prefix="sink-")
    delimited_sink(spark.createDataFrame([], "A string, B string"), empty)
    assert b"".join(open(p, "rb").read() for p in glob.glob(os.path.join(empty, "part-*"))) == b"A|B\r\n"
    assert sorted(r.line for r in read_delimited_lines(spark, out).collect()) == [
        '"a\nb"|1', '"a\r\n""b\r"|"\n"', "c|2"]


def test_a_batch_that_becomes_empty_is_replaced(spark):
    # Batches are made up for the test; one field holds a line break.
    root = tempfile.mkdtemp(prefix="published-")
    schema = "batch_date string, src_sys string, " + ", ".join(f"`{c}` string" for c in EXTRACT_COLUMNS)
    rows = spark.createDataFrame([(d, "ANX", *["x\ny"] * len(EXTRACT_COLUMNS)) for d in ("20230101", "20230101", "20230102")], schema)
    batches = rows.select("batch_date", "src_sys").distinct()
    counts = lambda r, b: {x.batch_date: x.data_rows for x in publish_batches(spark, r, b, root).collect()}
    assert counts(rows, batches) == {"20230101": 2, "20230102": 1}
    first = batches.where("batch_date = '20230101'")
    assert counts(rows.limit(0), first) == {"20230101": 0}
    assert counts(rows.where("batch_date = '20230102'"), batches) == {"20230101": 0, "20230102": 1}


def test_any_source_system_name_and_every_file_with_its_header(spark, monkeypatch):
    # Source systems are made up for the test; their names need escaping in a path.
    monkeypatch.setattr(batch, "ROWS_PER_FILE", 40)
    root = tempfile.mkdtemp(prefix="published-")
    names = ["A:X", "B, C", "d=e%", "ANX"]
    keys = ", ".join(f"{c} {t}" for c, t in zip(FUND_KEY, ("string", "int", "int")))
    schema = f"batch_date string, src_sys string, {keys}, " + ", ".join(f"`{c}` string" for c in EXTRACT_COLUMNS)
    rows = [("20230101", s, "f", n, 1, *[f"{n}"] * len(EXTRACT_COLUMNS)) for s in names[:3] for n in range(300)]
    batches = spark.createDataFrame([("20230101", s) for s in names], "batch_date string, src_sys string")
    for _ in range(2):
        listing = publish_batches(spark, spark.createDataFrame(rows, schema).repartition(4), batches, root).collect()
        assert {r.src_sys: r.data_rows for r in listing} == {"A:X": 300, "B, C": 300, "d=e%": 300, "ANX": 0}
        assert len([f for f in os.listdir(root) if f.startswith("output_name")]) == 4
        files = glob.glob(os.path.join(root, "output_name=*", "part-*"))
        assert len(files) > 8
        for file in files:
            lines = open(file, newline="").read().split("\r\n")
            numbers = [int(line.split("|")[0]) for line in lines[1:-1]]
            assert lines[0].startswith("POLICY_NUMBER|") and lines[-1] == "" and numbers == sorted(numbers)
        read = read_delimited(spark, root, EXTRACT_COLUMNS).groupBy("output_name").count().collect()
        assert {r.output_name: r["count"] for r in read} == {f"{s}MD_20230101.txt": 300 for s in names[:3]}
