"""The history of every transaction: its versions, their periods and what changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflat.operators.nested import one_or_many
from feedflat.plans import extract as X
from feedflat.plans import paths as P

FUND_LINES = "FUND_LINES"


def fund_lines() -> Column:
    """An event's fund lines in order, as one array."""
    results, n_alloc = P.FUND_RESULTS, one_or_many(P.ALLOCATIONS)
    return F.transform(P.ALLOCATIONS, lambda alloc, at: F.struct(
        *[c.alias(n) for n, c in X.fund_line_columns(alloc, at + 1, results, n_alloc).items()]))


def transaction_contents(emitted: DataFrame) -> DataFrame:
    """Each emitted event with a transaction number: where it was sent, and its ``content``."""
    columns = {**X.event_columns(), FUND_LINES: fund_lines()}
    sent = emitted.select(*X.KEY, "landed_at", F.struct(*[c.alias(n) for n, c in columns.items()]).alias("content"))
    return sent.withColumn("TRANS_SEQ_NUM", F.col("content.TRANS_SEQ_NUM")).where("TRANS_SEQ_NUM <> ''")


def versions(sent: DataFrame) -> DataFrame:
    """The versions of each transaction, with their ``content``.

    Sendings are taken in the order in which they landed. One with the same
    content as the one before belongs to its version; a return to older content
    opens a new one. A transaction's sendings pass one task in order; only
    neighbours are compared, and Spark keeps many of them on disk.
    """
    sequence = Window.partitionBy("TRANS_SEQ_NUM").orderBy("landed_at", "file_name", "record_no")
    everything = Window.partitionBy("TRANS_SEQ_NUM")
    placed = (sent.withColumn("before", F.lag("content").over(sequence))
              .withColumn("nth", F.row_number().over(sequence))
              .withColumn("sent", F.count(F.lit(1)).over(everything)))
    opened = placed.where(F.col("before").isNull() | (F.col("content") != F.col("before")))
    next_nth = F.lead("nth").over(sequence)
    names = sorted(sent.schema["content"].dataType.names)
    differs = [F.when(~F.col(f"content.`{n}`").eqNullSafe(F.col(f"before.`{n}`")), F.lit(n)) for n in names]
    changed = F.when(F.col("before").isNotNull(), F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return opened.select(
        "TRANS_SEQ_NUM",
        F.row_number().over(sequence).alias("version"),
        "file_name",
        "record_no",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(sequence).alias("valid_to"),
        next_nth.isNull().alias("is_current"),
        (F.coalesce(next_nth, F.col("sent") + 1) - F.col("nth")).cast("bigint").alias("sendings"),
        changed.alias("changed_columns"),
        "content",
    )
