"""The daily batch: select files, extract, and publish one file per batch.

A batch is one batch date and one source system. Its published name is
``<src_sys>MD_<batch_date>.txt``. Publishing writes a folder of that name
holding the batch's delimited part files (one for a small batch, several for
a large one, each with its header), replacing only the batches being written;
a batch with no rows gets a header-only file.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflat.plans.extract import EXTRACT_COLUMNS, FUND_KEY
from feedflat.session import new_work_dir
from feedflat.sinks.delimited import LINE_END, delimited_line, header_line

OUTPUT_SUFFIX = "MD_"
OUTPUT_EXTENSION = ".txt"
OUTPUT_COLUMN = "output_name"
REJECTS_RUN_COLUMN = "published_at"
#: Rows of a published file, about; a batch with more has several files.
ROWS_PER_FILE = 200_000


def output_name(src_sys, batch_date):
    return F.concat(src_sys, F.lit(OUTPUT_SUFFIX), batch_date, F.lit(OUTPUT_EXTENSION))


def batch_extract(extract: DataFrame, batch_files: DataFrame) -> DataFrame:
    """Extract rows of files that a batch selects, tagged with the batch.

    ``batch_files`` has one row per selected file (batch_date, file_name,
    src_sys); files of a null source system belong to no published batch.
    """
    files = batch_files.where(F.col("src_sys").isNotNull()).select("file_name", "batch_date", "src_sys")
    tagged = extract.join(files, "file_name")
    return tagged.select("batch_date", "src_sys", *[c for c in extract.columns])


def publish_batches(spark: SparkSession, batch_rows: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """Write every batch in ``batches`` (batch_date, src_sys) under ``root``
    and return the published listing (output_name, batch_date, src_sys, data_rows).

    One write job covers all batches, partitioned by output name and run with
    dynamic partition overwrite, so every other batch's folder is left alone.
    A batch's rows go to as many files as their number asks for, in document
    order within each; a batch without rows gets a header-only file. The rows
    are counted before they are written, so ``batch_rows`` should read a
    stored table.
    """
    name = F.coalesce(output_name(F.col("src_sys"), F.col("batch_date")), F.lit(""))
    counts = batch_rows.groupBy(name.alias(OUTPUT_COLUMN)).agg(F.count(F.lit(1)).alias("data_rows"))
    wanted = batches.select(name.alias(OUTPUT_COLUMN), "batch_date", "src_sys").distinct()
    listing = wanted.join(counts, OUTPUT_COLUMN, "left").fillna(0, ["data_rows"])
    path = new_work_dir(spark, "published-listing")
    listing.write.parquet(path)
    listing = spark.read.parquet(path)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = F.greatest(F.ceil(F.col("data_rows") / ROWS_PER_FILE), F.lit(1)).cast("int")
    task = F.pmod(F.hash(OUTPUT_COLUMN, "part"), F.lit(tasks))
    headers = (listing.select(OUTPUT_COLUMN, F.explode(F.sequence(F.lit(0), files - 1)).alias("part"))
               .select(OUTPUT_COLUMN, task.alias("task")).distinct()
               .select(OUTPUT_COLUMN, "task", F.lit(0).alias("is_data"), header_line(EXTRACT_COLUMNS).alias("line")))
    keys = [c for c in FUND_KEY if c in batch_rows.columns]
    place = F.struct(*keys) if keys else F.lit(0)
    data = (batch_rows.select(name.alias(OUTPUT_COLUMN), place.alias("place"), delimited_line(EXTRACT_COLUMNS).alias("line"))
            .join(listing.select(OUTPUT_COLUMN, files.alias("files")), OUTPUT_COLUMN)
            .withColumn("part", F.pmod(F.hash("place"), "files"))
            .select(OUTPUT_COLUMN, task.alias("task"), F.lit(1).alias("is_data"), "line", "place"))
    lines = data.unionByName(headers, allowMissingColumns=True)
    # Never null, which keeps the writer from sorting the lines anew.
    lines = lines.withColumn(OUTPUT_COLUMN, F.coalesce(OUTPUT_COLUMN, F.lit("")))
    placed = lines.repartitionById(tasks, "task").sortWithinPartitions(OUTPUT_COLUMN, "is_data", "place")
    (placed.select(OUTPUT_COLUMN, "line").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("lineSep", LINE_END).partitionBy(OUTPUT_COLUMN).text(root))
    return listing.select(OUTPUT_COLUMN, "batch_date", "src_sys", "data_rows")


def store_rejects(rejects: DataFrame, root: str) -> None:
    """Keep the rejected records of this run in a table beside the published batches."""
    run = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    rejects.write.parquet(f"{root.rstrip('/')}-rejects/{REJECTS_RUN_COLUMN}={run}")
