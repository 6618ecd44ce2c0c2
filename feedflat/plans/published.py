"""Loading published batch files into a typed table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflat.functions.amounts import exact_amount
from feedflat.functions.dates import SENTINEL_OUT
from feedflat.plans.batch import OUTPUT_COLUMN
from feedflat.plans.extract import EXTRACT_COLUMNS
from feedflat.sinks.delimited import read_delimited

TEXT_COLUMNS = ["POLICY_NUMBER", "TRANS_SEQ_NUM", "TRANS_CD", "PLAN_CODE", "FUND_NUMBER", "FUND_NAME"]
DATE_COLUMNS = [
    "TRANS_PROCESSED_DATE", "TRANS_EFFECTIVE_DATE", "REVERSAL_DATE", "POLICY_EFF_DT", "LAST_STAT_CHG_DT",
    "ANUIT_COMMENCEMNT_DT", "POLICY_ISS_DT",
]
AMOUNT_COLUMNS = [
    "BLLG_MODAL_PREM", "DSBRSMNT_AMT", "GROS_AMT", "NET_AMT", "TOT_MKT_VAL_ADJMT", "CHK_AMT", "AMT_FROM_MIN_SURNDR_BENF",
    "FLAT_FEE", "TRANS_AMT", "DPST_RETAIN_AGENT_1_AMT", "TOTAL_FED_WITHHOLDING", "TOTAL_STATE_WITHHOLDING",
    "DTH_CLM_DTH_CLM_INT_AMT", "CNCL_FREE_LOOK_INVST_LOSS", "INVST_PROFIT", "CNCL_FREE_LOOK_TOT_NET_PREM",
    "DTH_CLM_SEC_PAYEE_CHK_AMT", "FUND_AMOUNT", "FUND_AMT_SURR", "FUND_NET_PREM", "FUND_SURR_PEN", "FUND_ALLOC_AMT",
    "FUND_GAIN", "FUND_LOSS", "FUND_ADMIN_FEE",
]
LOAD_COLUMN = "loaded_at"


def _date(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def typed_rows(rows: DataFrame) -> DataFrame:
    """Published rows with dates and exact amounts, and the sorted names of columns whose text can't be read.

    An empty field and a date of eight zeros give null. ``rows`` has the
    extract's columns as text and ``output_name``.
    """
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in (*TEXT_COLUMNS, *DATE_COLUMNS, *AMOUNT_COLUMNS)}
    wrong = {c: (text[c] != "") & exact_amount(text[c]).isNull() for c in AMOUNT_COLUMNS}
    wrong |= {c: ~text[c].isin("", SENTINEL_OUT) & _date(text[c]).isNull() for c in DATE_COLUMNS}
    return rows.select(
        OUTPUT_COLUMN,
        *[text[c].alias(c) for c in TEXT_COLUMNS],
        *[_date(text[c]).alias(c) for c in DATE_COLUMNS],
        *[exact_amount(text[c]).alias(c) for c in AMOUNT_COLUMNS],
        F.array_compact(F.array(*[F.when(wrong[c], F.lit(c)) for c in sorted(wrong)])).alias("errors"),
    )


def load(spark: SparkSession, root: str) -> DataFrame:
    """Load all batches published under ``root`` and return their typed rows.

    Each run has a folder ``<root>-loaded/loaded_at=<time>`` with two tables,
    written by one job: ``readable=true`` for analysis, and ``readable=false``,
    the quarantine of rows with errors.
    """
    run = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root.rstrip('/')}-loaded/{LOAD_COLUMN}={run}"
    rows = typed_rows(read_delimited(spark, root, EXTRACT_COLUMNS))
    rows.withColumn("readable", F.size("errors") == 0).write.partitionBy("readable").parquet(path)
    return spark.read.parquet(path).select(rows.columns)
