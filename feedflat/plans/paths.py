"""Where each field of an event lives inside the parsed ``event`` struct.

Aliases follow the feed's blocks: POL policy data, COV coverage, PRM premium
values, TRX transaction header, RES transaction result, and so on. Blocks that
are expected once but may repeat are read only when they occur exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflat.operators.nested import first_element, members_below, only_member

# Prefix of the per-event derived columns (normalized dates, parsed amount).
FACT_PREFIX = "__fact_"

# Where each block below sits in the event, as a dotted element path; a job
# that reads only some blocks parses only these subtrees.
BLOCKS = {
    "TRX_NUM": "TrxNum",
    "POL": "PolicyHdr.PolicyHdrData",
    "COVERS": "PolicyHdr.PolicyCovHdr",
    "PRM": "PolicyHdr.PolicyPremValues",
    "ROLES": "PolicyHdr.PolicyHdrPartyRole",
    "CASH_DETAILS": "PolicyHdr.PolicyHdrCashDtl",
    "DISB": "PolicyHdr.DisbHdr",
    "ALLOCATIONS": "PolicyHdr.PolicyFundAlloc",
    "TRX": "PolicyHdr.TrxHdr.TrxHdrData",
    "PAY": "PolicyHdr.TrxHdr.TrxHdrPaymt",
    "TCASH": "PolicyHdr.TrxHdr.TrxHdrCashDtl",
    "TDISB": "PolicyHdr.TrxHdr.TrxHdrDisburse",
    "RES": "PolicyHdr.TrxHdr.TrxRes.TrxResData",
    "RESULT_HEADERS": "PolicyHdr.TrxHdr.TrxRes.TrxResFundResultsHdr",
}


def _build(root: Column | None = None) -> dict[str, Column]:
    """Column expressions of every block, below ``root`` (the ``event``
    column by default); built on first use because Columns need an active
    Spark session."""
    EVENT = F.col("event") if root is None else root
    TRX_NUM = EVENT["TrxNum"]
    POLICY = EVENT["PolicyHdr"]
    POL = POLICY["PolicyHdrData"]["PolicyHdrData"]
    COVERS = POLICY["PolicyCovHdr"]
    COV = only_member(COVERS)["PolicyCovHdrData"]["PolicyCovHdrData"]
    PRM = POLICY["PolicyPremValues"]["PolicyPremValuesData"]["PolicyPremValuesData"]
    ROLES = POLICY["PolicyHdrPartyRole"]
    CASH_DETAILS = POLICY["PolicyHdrCashDtl"]
    CASH = first_element(CASH_DETAILS)["CashDtl"]["CashDtlData"]["CashDtlData"]
    DISB = only_member(POLICY["DisbHdr"]["DisbDtl"])["DisbDtlData"]["DisbDtlData"]
    ALLOCATION_HEADERS = members_below(POLICY["PolicyFundAlloc"]["PolicyFundAllocFundAllocationHdr"], "FundAllocationHdr")
    ALLOCATIONS = members_below(ALLOCATION_HEADERS, "FundAllocationDtl")
    TRXH = POLICY["TrxHdr"]
    TRX = TRXH["TrxHdrData"]["TrxHdrData"]
    PAY = TRXH["TrxHdrPaymt"]["TrxHdrPaymtData"]["TrxHdrPaymtData"]
    TCASH = only_member(TRXH["TrxHdrCashDtl"])["CashDtl"]["CashDtlData"]["CashDtlData"]
    TDISB = TRXH["TrxHdrDisburse"]["TrxHdrDisburseData"]["TrxHdrDisburseData"]
    RES = TRXH["TrxRes"]["TrxResData"]["TrxResData"]
    RESULT_HEADERS = TRXH["TrxRes"]["TrxResFundResultsHdr"]
    FRHDR = only_member(RESULT_HEADERS)["FundResultsHdr"]
    FHDR = FRHDR["FundResultsHdrData"]["FundResultsHdrData"]
    FUND_RESULTS = FRHDR["FundResultsDtl"]
    TYPE_CODE = TRX["TrxTypeID"]["_code"]
    return {
        "EVENT": EVENT,
        "TRX_NUM": TRX_NUM,
        "POLICY": POLICY,
        "POL": POL,
        "COVERS": COVERS,
        "COV": COV,
        "PRM": PRM,
        "ROLES": ROLES,
        "CASH_DETAILS": CASH_DETAILS,
        "CASH": CASH,
        "DISB": DISB,
        "ALLOCATIONS": ALLOCATIONS,
        "TRXH": TRXH,
        "TRX": TRX,
        "PAY": PAY,
        "TCASH": TCASH,
        "TDISB": TDISB,
        "RES": RES,
        "RESULT_HEADERS": RESULT_HEADERS,
        "FRHDR": FRHDR,
        "FHDR": FHDR,
        "FUND_RESULTS": FUND_RESULTS,
        "TYPE_CODE": TYPE_CODE,
    }


def allocation_data(member: Column) -> Column:
    return member["FundAllocationDtlData"]["FundAllocationDtlData"]


def result_data(member: Column) -> Column:
    return member["FundResultsDtlData"]["FundResultsDtlData"]


def n_fund_results_summed() -> Column:
    """FundResultsDtl members summed over every fund-results header."""
    return F.coalesce(
        F.aggregate(
            _all()["RESULT_HEADERS"],
            F.lit(0),
            lambda acc, h: acc + F.coalesce(F.array_size(h["FundResultsHdr"]["FundResultsDtl"]), F.lit(0)),
        ),
        F.lit(0),
    )


def _build_groups(p: dict[str, Column]) -> dict[str, dict[str, Column]]:
    TRX, POL, COV, RES, PRM = p["TRX"], p["POL"], p["COV"], p["RES"], p["PRM"]
    # Date elements of an event, by name.
    DATE_FIELDS = {
        "ProcessedDate": TRX["ProcessedDate"],
        "EffectiveDate": TRX["EffectiveDate"],
        "ReversalDate": TRX["ReversalDate"],
        "PolicyEffDate": POL["PolicyEffDate"],
        "TimeStamp": POL["TimeStamp"],
        "IssueDate": COV["IssueDate"],
        "MatureExpiryDate": COV["MatureExpiryDate"],
    }

    # Event-level coded elements, by name, in the order the extract prints them.
    CODED_FIELDS = {
        "QualifiedCode": POL["QualifiedCode"],
        "IssueState": POL["IssueState"],
        "LOB": POL["LOB"],
        "Status": POL["Status"],
        "ReplacementType": POL["ReplacementType"],
        "PaymentMode": PRM["PaymentMode"],
        "TrxTypeID": TRX["TrxTypeID"],
        "LastPolicyStatus": RES["LastPolicyStatus"],
    }
    # Normalized dates and the interest amount, computed once per event by
    # feedflat.plans.status.event_facts and referenced by name.
    NORMALIZED_DATES = {name: F.col(f"{FACT_PREFIX}{name}") for name in DATE_FIELDS}
    CUM_INTEREST_VALUE = F.col(f"{FACT_PREFIX}CumInterest")
    return {
        "DATE_FIELDS": DATE_FIELDS,
        "CODED_FIELDS": CODED_FIELDS,
        "NORMALIZED_DATES": NORMALIZED_DATES,
        "CUM_INTEREST_VALUE": CUM_INTEREST_VALUE,
    }


_CACHE: dict[str, object] = {}


def fields_below(root: Column) -> dict:
    """The same paths below another struct column holding a parsed event."""
    p = _build(root)
    p.update(_build_groups(p))
    return p


def _all() -> dict:
    """Built once per Spark context (Columns are JVM objects of one context)."""
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    if _CACHE.get("context") is not sc:
        p = _build()
        p.update(_build_groups(p))
        _CACHE["context"], _CACHE["paths"] = sc, p
    return _CACHE["paths"]


def __getattr__(name: str):
    p = _all()
    if name in p:
        return p[name]
    raise AttributeError(name)
