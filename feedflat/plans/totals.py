"""Control totals of published batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflat.functions.amounts import TOTAL_TYPE, exact_amount, is_unreadable_amount, total
from feedflat.operators.nested import one_or_many
from feedflat.plans import extract as X
from feedflat.plans import paths as P

# Totals of amounts that an event has once, and the extract's columns they add up.
EVENT_TOTALS = {
    "gross_amount": "GROS_AMT",
    "net_amount": "NET_AMT",
    "federal_withholding": "TOTAL_FED_WITHHOLDING",
    "state_withholding": "TOTAL_STATE_WITHHOLDING",
    "commission_withheld": "DPST_RETAIN_AGENT_1_AMT",
}


def control_totals(emitted: DataFrame, batch_files: DataFrame) -> DataFrame:
    """One row per batch, transaction code and reversal indicator.

    An event's own amounts count once, whatever the number of its funds; its
    allocations are added up within the event, so that no row is exploded.
    Sums are exact. Texts that are no amounts add nothing and are counted.
    """
    amounts = X.amount_columns()
    allocated = F.transform(P.ALLOCATIONS, lambda a: F.coalesce(P.allocation_data(a)["Amount"], F.lit("")))
    events = emitted.select(
        "file_name",
        X.identity_columns()["TRANS_CD"].alias("TRANS_CD"),
        X.date_columns()["REVERSAL_INDICATOR"].alias("REVERSAL_INDICATOR"),
        one_or_many(P.ALLOCATIONS).alias("fund_rows"),
        allocated.alias("allocated"),
        *[amounts[column].alias(name) for name, column in EVENT_TOTALS.items()],
    )
    files = batch_files.where(F.col("src_sys").isNotNull()).select("file_name", "batch_date", "src_sys")
    texts = F.concat(F.array(*EVENT_TOTALS), "allocated")
    in_event = F.aggregate("allocated", F.lit(0).cast(TOTAL_TYPE), lambda acc, text: (
        acc + F.coalesce(exact_amount(text), F.lit(0))).cast(TOTAL_TYPE))
    return events.join(files, "file_name").groupBy("batch_date", "src_sys", "TRANS_CD", "REVERSAL_INDICATOR").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("fund_rows").cast("bigint").alias("fund_rows"),
        *[total(exact_amount(F.col(name))).alias(name) for name in EVENT_TOTALS],
        total(in_event).alias("allocated_amount"),
        F.sum(F.size(F.filter(texts, is_unreadable_amount))).cast("bigint").alias("unreadable_amounts"),
    )
