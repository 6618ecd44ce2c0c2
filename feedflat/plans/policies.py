"""The current state of each policy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflat.operators.lookups import keyed_overrides
from feedflat.plans import extract as X

STATE_COLUMNS = [
    "POLICY_STAT", "LAST_STAT_CHG_DT", "PLAN_CODE", "PREM_TYP", "ST", "RESDNT_ST", "ISS_AGE", "POLICY_EFF_DT",
    "POLICY_ISS_DT", "ANUIT_COMMENCEMNT_DT",
]


def policy_master(emitted: DataFrame, overrides: DataFrame) -> DataFrame:
    """One row per policy: the values of its latest event, and its number of transactions.

    The latest event was processed last; of equals, the one that landed last,
    by file name and record. An event that arrives late thus never replaces a
    newer state. Events are reduced to one for each transaction first, wherever
    they lie, so that a policy with a large share of all events is spread over
    many tasks and its transactions are counted without a set of them.
    """
    columns = {**X.identity_columns(), **X.date_columns(), **X.code_columns()}
    named = {c: columns[c] for c in ("POLICY_NUMBER", "TRANS_SEQ_NUM", "TRANS_PROCESSED_DATE", *STATE_COLUMNS)}
    events = X.event_level(emitted, named, keep=["landed_at"]).where("POLICY_NUMBER <> ''")
    state = F.struct("TRANS_PROCESSED_DATE", "landed_at", "file_name", "record_no", "TRANS_SEQ_NUM", *STATE_COLUMNS)
    by_transaction = events.groupBy("POLICY_NUMBER", "TRANS_SEQ_NUM").agg(F.max(state).alias("latest"))
    by_policy = by_transaction.groupBy("POLICY_NUMBER").agg(
        F.max("latest").alias("latest"), F.count(F.lit(1)).alias("transactions"))
    masters = by_policy.select("POLICY_NUMBER", "latest.*", "transactions")
    corrected = {c: o for c, o in X.OVERRIDE_COLUMNS.items() if c in STATE_COLUMNS}
    fixed = keyed_overrides(masters, X.winning_overrides(overrides), "TRANS_SEQ_NUM", "trans_seq_num", corrected)
    return fixed.select("POLICY_NUMBER", "TRANS_SEQ_NUM", "TRANS_PROCESSED_DATE", *STATE_COLUMNS, "transactions")
