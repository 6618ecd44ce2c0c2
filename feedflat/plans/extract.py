"""The transaction-and-fund extract: nested commission events to flat text rows.

One output row per emitted event and fund allocation, 143 text columns. The
plan is: classify records (parse, source system, allow-list, validation),
compute every event-level column once per event, apply keyed corrections at
event grain, then explode allocations and pair each with the fund result at
the same position. No value is null: absent optional values print as ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflat.functions import codes as C
from feedflat.functions import dates as D
from feedflat.functions.expr import per_session
from feedflat.functions.numbers import sign_split_value
from feedflat.functions.text import blank_if_null
from feedflat.operators.lookups import bounded_broadcast, keyed_overrides, latest_override
from feedflat.operators.nested import (
    explode_children,
    first_matching,
    one_or_many,
    placeholder_columns,
    positional_member,
)
from feedflat.plans import paths as P

KEY = ["file_name", "record_no"]
FUND_KEY = KEY + ["fund_pos"]

OWNER_ROLE = "owner"
REPLACEMENT_DEFAULT = "NOT AVAILABLE"

# Target-layout columns with no source: each NAME is followed by NAME_DESC,
# always printed as PLACEHOLDER_VALUE and PLACEHOLDER_DESC, in this order.
PLACEHOLDER_NAMES = [
    "SUSPD_CD", "FREQ", "DISTN_CD", "CNTR_MAIL_DEST_CD", "STAT_CO", "ANN_STMT_TYP", "OWNSHP_TYP",
    "SPECL_COND_CD", "TEL_AUTH_CD", "CONV_CD", "APPL_SRC", "SIGN_RCVD_IND", "DCA_OPT_CD", "RESTR_CD",
    "PMT_METH", "GRP_INDIV_IND", "MGMT_ID", "COMM_PLAN_TYP", "TRANS_SRC_CD", "DOF_CUTOFF_IND",
    "ROLLOVER_CD", "ASSET_ACCT_CD", "DB_RLE_IND", "WD_BASIS_IND", "TRANS_LVL_IND", "TRANS_TYP_IND",
    "INTRNL_TRANS_DPST_TYP", "TRNSFR_TYP", "SEG_RESTR_CD", "REBAL_TYP", "PAYOUT_OPT", "PAYOUT_MODE",
    "GROS_NET_IND", "VAL_ADJMT_TYP", "DTH_SEG_STAT", "TRANS_TYPE_IND",
]
PLACEHOLDER_VALUE = "NULL"
PLACEHOLDER_DESC = "NOT AVAILABLE"
# Gain and loss amounts are always printed as this constant.
ZERO_AMOUNT = "0"

# Sourced columns in print order (columns 1-71 of the layout).
SOURCED_COLUMNS = [
    "POLICY_NUMBER", "TRANS_SEQ_NUM", "TRANS_CD", "TRANS_CD_DESC", "TRANS_PROCESSED_DATE",
    "TRANS_EFFECTIVE_DATE", "REVERSAL_DATE", "TRANS_RVSL_CD", "REVERSAL_INDICATOR", "TRANS_RVSL_CD_DESC",
    "FUND_NUMBER", "QUAL_NON_QUAL_IND", "QUAL_NON_QUAL_IND_DESC", "PLAN_CODE", "LN_OF_BUS_CD",
    "LN_OF_BUS_CD_DESC", "ST", "ST_DESC", "POLICY_EFF_DT", "PRIOR_POLICY_STAT", "PRIOR_POLICY_STAT_DESC",
    "PREM_TYP", "PREM_TYP_DESC", "ISS_AGE", "LAST_STAT_CHG_DT", "BLLG_MODAL_PREM", "ANUIT_COMMENCEMNT_DT",
    "POLICY_STAT", "POLICY_STAT_DESC", "RESDNT_ST", "RESDNT_ST_DESC", "POLICY_ISS_DT", "PROC_YRMO",
    "POLICY_DUR", "DSBRSMNT_IND", "DSBRSMNT_IND_DESC", "PAYOUT_MODE_CD", "PAYOUT_MODE_CD_DESC",
    "DSBRSMNT_AMT", "GROS_AMT", "NET_AMT", "1035_EXCHG_IND", "1035_EXCHG_IND_DESC", "TOT_MKT_VAL_ADJMT",
    "GAIN_AMT", "LOSS_AMT", "CHK_AMT", "AMT_FROM_MIN_SURNDR_BENF", "FLAT_FEE", "TRANS_AMT",
    "DPST_RETAIN_AGENT_1_AMT", "TOTAL_FED_WITHHOLDING", "TOTAL_STATE_WITHHOLDING", "DTH_CLM_DTH_CLM_INT_AMT",
    "CNCL_FREE_LOOK_INVST_LOSS", "INVST_PROFIT", "CNCL_FREE_LOOK_TOT_NET_PREM", "DTH_CLM_SEC_PAYEE_CHK_AMT",
    "REPLC_TYP_CD", "REPLC_TYP_CD_DESC", "FUND_NAME", "FUND_TYP_CD", "FUND_TYP_CD_DESC", "FUND_ALLOC_AMT",
    "FUND_GAIN", "FUND_LOSS", "FUND_AMOUNT", "FUND_ADMIN_FEE", "FUND_AMT_SURR", "FUND_NET_PREM",
    "FUND_SURR_PEN",
]

EXTRACT_COLUMNS = SOURCED_COLUMNS + [n for name in PLACEHOLDER_NAMES for n in (name, f"{name}_DESC")]

# Columns a manual correction may replace, with the correction table's column.
OVERRIDE_COLUMNS = {
    "PLAN_CODE": "plan_code",
    "ISS_AGE": "iss_age",
    "POLICY_EFF_DT": "policy_eff_dt",
    "PROC_YRMO": "proc_yrmo",
    "POLICY_ISS_DT": "policy_iss_dt",
}


def _pair(coded: Column, name: str) -> dict[str, Column]:
    code, desc = C.code_description_pair(coded)
    return {name: code, f"{name}_DESC": desc}


@per_session
def identity_columns() -> dict[str, Column]:
    """Identity, type and flag columns of an event."""
    trans_cd, trans_desc = C.reclassify_transaction(
        P.TYPE_CODE,
        P.TRX["TrxTypeID"]["_VALUE"],
        P.TCASH["PaymentType"]["_VALUE"],
        P.POL["Qualified"]["_VALUE"],
        P.TDISB["RequestType"]["_VALUE"],
    )
    qualified = C.text_of(P.POL["Qualified"])
    exch, exch_desc = C.exchange_flag(trans_cd)
    return {
        "POLICY_NUMBER": blank_if_null(P.POL["PolicyNumber"]),
        "TRANS_SEQ_NUM": blank_if_null(P.TRX_NUM),
        "TRANS_CD": blank_if_null(trans_cd),
        "TRANS_CD_DESC": trans_desc,
        "QUAL_NON_QUAL_IND": C.qualified_flag(qualified),
        "QUAL_NON_QUAL_IND_DESC": blank_if_null(qualified),
        "PLAN_CODE": blank_if_null(P.COV["PlanCode"]),
        "ISS_AGE": blank_if_null(P.COV["IssueAge"]),
        "POLICY_DUR": blank_if_null(P.RES["PolicyYear"]),
        "1035_EXCHG_IND": exch,
        "1035_EXCHG_IND_DESC": exch_desc,
    }


DATE_COLUMNS = {
    "TRANS_PROCESSED_DATE": "ProcessedDate",
    "TRANS_EFFECTIVE_DATE": "EffectiveDate",
    "REVERSAL_DATE": "ReversalDate",
    "POLICY_EFF_DT": "PolicyEffDate",
    "LAST_STAT_CHG_DT": "TimeStamp",
    "ANUIT_COMMENCEMNT_DT": "MatureExpiryDate",
    "POLICY_ISS_DT": "IssueDate",
}


def reversal_columns(raw: Column, n: Column | None = None) -> dict[str, Column]:
    """Reversal flags of a raw reversal date ``raw`` whose normalized value is ``n``."""
    n = D.normalize_date(raw) if n is None else n
    indicator = D.reversal_indicator(raw, n)
    return {
        "TRANS_RVSL_CD": D.reversal_code(n),
        "REVERSAL_INDICATOR": indicator,
        "TRANS_RVSL_CD_DESC": D.reversal_description(indicator),
    }


@per_session
def date_columns() -> dict[str, Column]:
    """The seven normalized dates, reversal flags and the processing period."""
    dates = {name: blank_if_null(P.NORMALIZED_DATES[src]) for name, src in DATE_COLUMNS.items()}
    flags = reversal_columns(P.DATE_FIELDS["ReversalDate"], P.NORMALIZED_DATES["ReversalDate"])
    order = ["TRANS_PROCESSED_DATE", "TRANS_EFFECTIVE_DATE", "REVERSAL_DATE"]
    cols = {name: dates[name] for name in order}
    cols.update(flags)
    cols.update({name: c for name, c in dates.items() if name not in order})
    cols["PROC_YRMO"] = D.period_prefix(dates["TRANS_PROCESSED_DATE"])
    return cols


def owner_residence(roles: Column | None = None) -> tuple[Column, Column]:
    """(state code, state text) of the first party whose role, lower-cased but
    not trimmed, is ``owner``; both '' without an owner or address state."""
    roles = P.ROLES if roles is None else roles
    owner = first_matching(roles, lambda r: F.lower(r["Role"]["RoleData"]["RoleData"]["RoleType"]["_VALUE"]) == OWNER_ROLE)
    state = owner["Party"]["PartyAddress"]["Address"]["AddressData"]["AddressData"]["AddressState"]
    return C.code_description_pair(state)


@per_session
def code_columns() -> dict[str, Column]:
    """Code and description pairs of an event."""
    cols: dict[str, Column] = {}
    cols.update(_pair(P.POL["QualifiedCode"], "LN_OF_BUS_CD"))
    cols.update(_pair(P.POL["IssueState"], "ST"))
    cols.update(_pair(P.RES["LastPolicyStatus"], "PRIOR_POLICY_STAT"))
    cols.update(_pair(P.POL["LOB"], "PREM_TYP"))
    cols.update(_pair(P.POL["Status"], "POLICY_STAT"))
    cols.update(_pair(P.PRM["PaymentMode"], "PAYOUT_MODE_CD"))
    cols.update(_pair(P.DISB["DestinationType"], "DSBRSMNT_IND"))
    replacement = P.POL["ReplacementType"]
    has_text = replacement["_code"].isNotNull() & (F.coalesce(replacement["_VALUE"], F.lit("")) != "")
    cols["REPLC_TYP_CD"] = blank_if_null(replacement["_code"])
    cols["REPLC_TYP_CD_DESC"] = F.when(has_text, replacement["_VALUE"]).otherwise(F.lit(REPLACEMENT_DEFAULT))
    st, st_desc = owner_residence()
    cols["RESDNT_ST"] = st
    cols["RESDNT_ST_DESC"] = st_desc
    return cols


@per_session
def amount_columns() -> dict[str, Column]:
    """Money columns copied as written, plus the interest sign split."""
    loss, profit = sign_split_value(P.CUM_INTEREST_VALUE)
    disb_amt = blank_if_null(P.DISB["DisbAmt"])
    fund_balance = blank_if_null(P.FHDR["FundBalance"])
    return {
        "BLLG_MODAL_PREM": blank_if_null(P.PRM["ModalPrem"]),
        "DSBRSMNT_AMT": disb_amt,
        "GROS_AMT": blank_if_null(P.RES["AmtProcessed"]),
        "NET_AMT": blank_if_null(P.RES["NetAmtApplied"]),
        "TOT_MKT_VAL_ADJMT": blank_if_null(P.RES["MVAAmount"]),
        "CHK_AMT": disb_amt,
        "AMT_FROM_MIN_SURNDR_BENF": blank_if_null(P.RES["OverShortPayment"]),
        "FLAT_FEE": blank_if_null(P.DISB["MailCharge"]),
        "TRANS_AMT": blank_if_null(P.PAY["AmountRequested"]),
        "DPST_RETAIN_AGENT_1_AMT": blank_if_null(P.CASH["CommissionWithheld"]),
        "TOTAL_FED_WITHHOLDING": blank_if_null(P.RES["TotalFederalWithholding"]),
        "TOTAL_STATE_WITHHOLDING": blank_if_null(P.RES["TotalStateWithholding"]),
        "DTH_CLM_DTH_CLM_INT_AMT": blank_if_null(P.RES["StatutoryInterest"]),
        "CNCL_FREE_LOOK_INVST_LOSS": blank_if_null(loss),
        "INVST_PROFIT": blank_if_null(profit),
        "CNCL_FREE_LOOK_TOT_NET_PREM": blank_if_null(P.RES["CumPremium"]),
        "DTH_CLM_SEC_PAYEE_CHK_AMT": disb_amt,
        "FUND_AMOUNT": fund_balance,
        "FUND_AMT_SURR": blank_if_null(P.RES["GrossSurrValue"]),
        "FUND_NET_PREM": fund_balance,
        "FUND_SURR_PEN": blank_if_null(P.RES["SurrenderCharge"]),
    }


@per_session
def event_columns() -> dict[str, Column]:
    cols: dict[str, Column] = {}
    for part in (identity_columns(), date_columns(), code_columns(), amount_columns()):
        cols.update(part)
    return cols


def fund_line_columns(alloc: Column, pos: Column, results: Column, n_alloc: Column) -> dict[str, Column]:
    """Per-allocation columns: the allocation itself and the fund result at the
    same position. Results pair only when (one allocation) equals (one result),
    since a lone member cannot be told apart from a list of one otherwise."""
    data = P.allocation_data(alloc)
    fund = data["Fund"]
    n_results = one_or_many(results)
    guard = (n_alloc == 1) == (n_results == 1)
    result = P.result_data(positional_member(results, pos, guard))
    gain_loss = blank_if_null(result["GainLoss"])
    fund_type = result["FundType"]
    return {
        "FUND_NUMBER": C.zero_pad(fund["_code"]),
        "FUND_NAME": blank_if_null(C.description_of(fund)),
        "FUND_ALLOC_AMT": blank_if_null(data["Amount"]),
        "FUND_TYP_CD": blank_if_null(fund_type["_code"]),
        "FUND_TYP_CD_DESC": blank_if_null(C.description_of(fund_type)),
        "FUND_GAIN": gain_loss,
        "FUND_LOSS": gain_loss,
        "FUND_ADMIN_FEE": blank_if_null(result["IndexFee"]),
    }


def event_level(emitted: DataFrame, columns: dict[str, Column], keep_groups: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Project event-level columns once per event (before any explode), with
    the columns of ``emitted`` named in ``keep``."""
    extra = [F.col(c) for c in keep]
    if keep_groups:
        extra += [
            P.ALLOCATIONS.alias("__allocs"),
            P.FUND_RESULTS.alias("__results"),
            one_or_many(P.ALLOCATIONS).alias("__n_alloc"),
        ]
    return emitted.select(*KEY, *[c.alias(n) for n, c in columns.items()], *extra)


def explode_fund_lines(event_rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per allocation of each event row, with the per-fund columns."""
    exploded = explode_children(event_rows, F.col("__allocs"), member="__alloc", position="fund_pos")
    lines = fund_line_columns(F.col("__alloc"), F.col("fund_pos"), F.col("__results"), F.col("__n_alloc"))
    return exploded.select(*KEY, "fund_pos", *keep, *[c.alias(n) for n, c in lines.items()])


def winning_overrides(overrides: DataFrame) -> DataFrame:
    """One correction per transaction number: latest entered, then highest id."""
    return latest_override(
        overrides.select("trans_seq_num", "entered_at", "override_id", *OVERRIDE_COLUMNS.values()),
        "trans_seq_num",
        ["entered_at", "override_id"],
    )


def transaction_fund_extract(emitted: DataFrame, overrides: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The full extract of emitted events: key columns, the columns of
    ``emitted`` named in ``keep``, then the 143 layout columns in print order."""
    events = event_level(emitted, event_columns(), keep_groups=True, keep=keep)
    if overrides is not None:
        # Broadcast once its size is checked, so that the events, which are wide, stay where they are.
        winners = bounded_broadcast(winning_overrides(overrides), source=overrides)
        events = keyed_overrides(events, winners, "TRANS_SEQ_NUM", "trans_seq_num", OVERRIDE_COLUMNS)
    lines = explode_fund_lines(events, [*keep, *event_columns()])
    filled = placeholder_columns(lines, placeholder_values())
    return filled.select(*FUND_KEY, *keep, *[F.col(f"`{name}`") for name in EXTRACT_COLUMNS])


def placeholder_values() -> dict[str, str]:
    """Constant columns of the layout: the zero gain and loss amounts and the
    placeholder pairs."""
    values = {"GAIN_AMT": ZERO_AMOUNT, "LOSS_AMT": ZERO_AMOUNT}
    for name in PLACEHOLDER_NAMES:
        values[name] = PLACEHOLDER_VALUE
        values[f"{name}_DESC"] = PLACEHOLDER_DESC
    return values
