"""Statements of policies and the money of funds, with every transaction counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflat.functions.amounts import TOTAL_TYPE, exact_amount, is_unreadable_amount, total
from feedflat.plans import extract as X

TRANSACTION_COLUMNS = ["POLICY_NUMBER", "TRANS_SEQ_NUM", "TRANS_CD", "REVERSAL_INDICATOR", "TRANS_PROCESSED_DATE"]
# Amounts of a statement's line, and the extract's columns that hold them.
LINE_AMOUNTS = {
    "gross_amount": "GROS_AMT",
    "federal_withholding": "TOTAL_FED_WITHHOLDING",
    "state_withholding": "TOTAL_STATE_WITHHOLDING",
    "commission_withheld": "DPST_RETAIN_AGENT_1_AMT",
}
YEAR_TO_DATE = {
    "federal_ytd": "federal_withholding", "state_ytd": "state_withholding", "commission_ytd": "commission_withheld"}
FUND_AMOUNTS = {"allocated_amount": "FUND_ALLOC_AMT", "gain_loss": "FUND_GAIN", "admin_fee": "FUND_ADMIN_FEE"}


def last_sendings(events: DataFrame) -> DataFrame:
    """The last event of each transaction number, by landing, file and record;
    an event without a number is a transaction of its own."""
    order = ["landed_at", "file_name", "record_no"]
    rest = [c for c in events.columns if c not in (*order, "TRANS_SEQ_NUM")]
    unnumbered = F.when(F.col("TRANS_SEQ_NUM") == "", F.struct("file_name", "record_no"))
    return (events.groupBy("TRANS_SEQ_NUM", unnumbered.alias("__unnumbered"))
            .agg(F.max(F.struct(*order, *rest)).alias("__last")).select("TRANS_SEQ_NUM", "__last.*"))


def statement_lines(emitted: DataFrame) -> DataFrame:
    """One row per transaction with its exact amounts; null where a text is no amount."""
    identity, dates, amounts = X.identity_columns(), X.date_columns(), X.amount_columns()
    columns = {c: (identity | dates)[c] for c in TRANSACTION_COLUMNS}
    columns |= {name: exact_amount(amounts[c]) for name, c in LINE_AMOUNTS.items()}
    return last_sendings(X.event_level(emitted, columns, keep=["landed_at"]))


def policy_statement(lines: DataFrame) -> DataFrame:
    """Number each policy's lines, and add what was withheld so far in the year.

    Whole days are totalled first, and a line adds its place within the day.
    So a policy with a large share of all lines is sorted day by day in many
    tasks. Reads ``lines`` twice; pass a stored table.
    """
    day = ["POLICY_NUMBER", "TRANS_PROCESSED_DATE"]
    year = F.substring("TRANS_PROCESSED_DATE", 1, 4)
    days = lines.groupBy(*day, "REVERSAL_INDICATOR").agg(
        F.count(F.lit(1)).alias("__lines"), *[total(F.col(c)).alias(f"__{name}") for name, c in YEAR_TO_DATE.items()])
    upto = Window.partitionBy("POLICY_NUMBER").orderBy("TRANS_PROCESSED_DATE").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("POLICY_NUMBER", year, "REVERSAL_INDICATOR").orderBy("TRANS_PROCESSED_DATE").rowsBetween(
        Window.unboundedPreceding, -1)
    before = days.select(
        *day, "REVERSAL_INDICATOR",
        (F.sum("__lines").over(upto) - F.sum("__lines").over(Window.partitionBy(*day))).alias("__lines"),
        *[F.coalesce(F.sum(f"__{name}").over(earlier), F.lit(0)).cast(TOTAL_TYPE).alias(f"__{name}") for name in YEAR_TO_DATE])
    order = ["landed_at", "file_name", "record_no"]
    so_far = Window.partitionBy(*day, "REVERSAL_INDICATOR").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = lines.join(before, [*day, "REVERSAL_INDICATOR"]).withColumns({
        "line_no": F.col("__lines") + F.row_number().over(Window.partitionBy(*day).orderBy(*order)),
        **{name: (F.col(f"__{name}") + F.coalesce(F.sum(c).over(so_far), F.lit(0))).cast(TOTAL_TYPE)
           for name, c in YEAR_TO_DATE.items()}})
    return numbered.select(
        "POLICY_NUMBER", "line_no", "file_name", "record_no", "TRANS_SEQ_NUM", "TRANS_CD", "REVERSAL_INDICATOR",
        "TRANS_PROCESSED_DATE", *LINE_AMOUNTS, *YEAR_TO_DATE)


def fund_money_by_month(emitted: DataFrame) -> DataFrame:
    """Money of every fund by month, transaction code and reversal indicator.

    Lines are added up for each transaction, then for each policy, then for the
    group, so that transactions and policies are counted without sets of them.
    """
    columns = {c: (X.identity_columns() | X.date_columns())[c] for c in TRANSACTION_COLUMNS}
    last = last_sendings(X.event_level(emitted, columns, keep_groups=True, keep=["landed_at"]))
    lines = X.explode_fund_lines(last, TRANSACTION_COLUMNS).withColumn("month", F.substring("TRANS_PROCESSED_DATE", 1, 6))
    group = ["FUND_NUMBER", "month", "TRANS_CD", "REVERSAL_INDICATOR"]
    unreadable = F.size(F.filter(F.array(*FUND_AMOUNTS.values()), is_unreadable_amount))
    sums = lambda: [total(F.col(name)).alias(name) for name in FUND_AMOUNTS]
    counted = lambda *names: [F.sum(name).cast("bigint").alias(name) for name in names]
    by_transaction = lines.groupBy(*group, "POLICY_NUMBER", "file_name", "record_no").agg(
        F.count(F.lit(1)).alias("fund_lines"), F.sum(unreadable).alias("unreadable_amounts"),
        *[total(exact_amount(F.col(c))).alias(name) for name, c in FUND_AMOUNTS.items()])
    by_policy = by_transaction.groupBy(*group, "POLICY_NUMBER").agg(
        F.count(F.lit(1)).alias("transactions"), *counted("fund_lines", "unreadable_amounts"), *sums())
    return by_policy.groupBy(*group).agg(
        *counted("transactions"), F.count(F.lit(1)).alias("policies"), *counted("fund_lines"), *sums(), *counted("unreadable_amounts"))
