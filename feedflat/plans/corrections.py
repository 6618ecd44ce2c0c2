"""What a file's new landing changes in the extract that was already loaded.

Consumers who loaded a file's earlier publication need not load all of it
again: they take back the rows that the new landing no longer gives, and add
those that it gives anew. Rows are compared as a multiset, by all their
columns, so that neither their order nor their numbering in the file matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflat.plans.extract import EXTRACT_COLUMNS

TAKE_BACK, ADD = "take_back", "add"


def followed_landings(events: DataFrame, file_names: DataFrame) -> DataFrame:
    """The landings of files that landed more than once: ``file_name``,
    ``landed_at``, the next landing's time, and whether one came before."""
    landings = events.join(file_names.select("file_name").distinct(), "file_name", "left_semi").select(
        "file_name", "landed_at").distinct()
    order = Window.partitionBy("file_name").orderBy("landed_at")
    placed = landings.withColumn("next_at", F.lead("landed_at").over(order)).withColumn(
        "has_before", F.lag("landed_at").over(order).isNotNull())
    return placed.where(F.col("has_before") | F.col("next_at").isNotNull())


def row_changes(extract: DataFrame, landings: DataFrame) -> DataFrame:
    """The full rows to take back and to add at every landing that has an earlier one.

    ``extract`` holds the rows of each landing as if it were the current one,
    with ``file_name`` and ``landed_at``. Each row counts for its own landing
    and against the next; what is left over is the difference. Returns
    ``file_name``, ``landed_at`` (of the later landing), ``change``, ``copies``
    and the extract's columns. Applying the changes to the earlier landing's
    rows gives exactly the later one's.
    """
    counted = F.array_compact(F.array(
        F.when(F.col("has_before"), F.struct(F.col("landed_at").alias("at"), F.lit(1).alias("sign"))),
        F.when(F.col("next_at").isNotNull(), F.struct(F.col("next_at").alias("at"), F.lit(-1).alias("sign")))))
    columns = [f"`{c}`" for c in EXTRACT_COLUMNS]
    sides = extract.join(landings, ["file_name", "landed_at"]).select("file_name", F.explode(counted).alias("side"), *columns)
    # Texts are joined with their lengths, so that different rows never give the same text.
    content = F.sha2(F.array_join(F.transform(F.array(*columns), lambda t: F.concat_ws(":", F.length(t), t)), "|"), 256)
    net = sides.groupBy("file_name", F.col("side.at").alias("landed_at"), content.alias("content")).agg(
        F.sum("side.sign").alias("net"), F.first(F.struct(*columns)).alias("row"))
    return net.where("net <> 0").select(
        "file_name", "landed_at", F.when(F.col("net") > 0, ADD).otherwise(TAKE_BACK).alias("change"),
        F.abs("net").alias("copies"), "row.*")


def change_summary(changes: DataFrame) -> DataFrame:
    """Rows to take back and to add for each landing and transaction."""

    def copies(change: str):
        return F.coalesce(F.sum(F.when(F.col("change") == change, F.col("copies"))), F.lit(0)).cast("bigint")

    return changes.groupBy("file_name", "landed_at", "TRANS_SEQ_NUM").agg(
        copies(TAKE_BACK).alias("rows_taken_back"), copies(ADD).alias("rows_added"))
