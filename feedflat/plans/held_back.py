"""What the feed delivered but no batch publishes, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflat.functions.amounts import exact_amount, total
from feedflat.operators.lookups import lookup_filter
from feedflat.plans import paths as P
from feedflat.plans import status as S
from feedflat.sources.batch_files import batch_date_of

UNMATCHED_FILE, NO_SOURCE_SYSTEM, TYPE_NOT_ALLOWED = "unmatched_file", "no_source_system", "type_not_allowed:"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def causes() -> Column:
    """All that keeps a screened record out of every batch; empty for a published one."""
    no_system = F.col("src_sys").isNull()
    typed = F.col("well_formed") & P.TYPE_CODE.isNotNull()
    found = F.array(
        F.when(F.col("landed").isNull() | batch_date_of(F.col("file_name")).isNull(), UNMATCHED_FILE),
        F.when(no_system, NO_SOURCE_SYSTEM),
        F.when(typed & ~no_system & ~F.col("allowed"), F.concat(F.lit(TYPE_NOT_ALLOWED), P.TYPE_CODE)),
    )
    return F.concat(F.array_compact(found), S.reasons_column())


def _spelling(code: Column) -> Column:
    """A code without what typing errors change: case and surrounding spaces."""
    return F.translate(F.trim(code), _CAPITALS, _CAPITALS.lower())


def held_back_events(screened: DataFrame, feed_files: DataFrame, codes: DataFrame) -> DataFrame:
    """Records and money by source system and cause; a record counts under each of its causes.

    Counts are first made for each file, so that distinct files need no
    second look at the records. A type that is not allowed comes with the
    allowed codes of its source system that only differ in spelling.
    """
    landed = feed_files.select("file_name", F.lit(True).alias("landed")).distinct()
    records = screened.join(landed, "file_name", "left").select(
        "file_name", F.coalesce("src_sys", F.lit("")).alias("src_sys"),
        exact_amount(P.RES["AmtProcessed"]).alias("amount"), F.explode(causes()).alias("cause"))
    in_files = records.groupBy("src_sys", "cause", "file_name").agg(
        F.count(F.lit(1)).alias("events"), total(F.col("amount")).alias("amount"))
    held = in_files.groupBy("src_sys", "cause").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("files"), total(F.col("amount")).alias("gross_amount"))

    spelled = lookup_filter(codes, feed_files).groupBy("src_sys", _spelling(F.col("fin_trans_cd")).alias("spelling")).agg(
        F.array_sort(F.collect_set("fin_trans_cd")).alias("similar"))
    code = F.when(F.col("cause").startswith(TYPE_NOT_ALLOWED), F.substring("cause", len(TYPE_NOT_ALLOWED) + 1, 1 << 30))
    return held.withColumn("spelling", _spelling(code)).join(spelled, ["src_sys", "spelling"], "left").select(
        "src_sys", "cause", "events", "files", "gross_amount",
        F.coalesce("similar", F.array().cast("array<string>")).alias("similar_codes"))
