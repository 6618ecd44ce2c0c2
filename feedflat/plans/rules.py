"""Validation rules of a commission event.

An event is rejected when a required element is absent, when a required coded
element lacks its code or text, when a required date or the interest amount
cannot be read, or when the coverage block repeats. Optional elements and the
allocation count are not part of these rules. Empty text passes except for
dates and the interest amount.

Rules read the per-event facts added by
:func:`feedflat.plans.status.event_facts`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflat.functions.expr import per_session
from feedflat.operators.nested import one_or_many
from feedflat.operators.quality import Rule
from feedflat.plans import paths as P

MALFORMED = "malformed"
NO_TYPE_CODE = "no_type_code"
NO_ALLOCATION = "no_allocation"


def missing(name: str) -> str:
    return f"missing:{name}"


def bad_date(name: str) -> str:
    return f"bad_date:{name}"


def required_text() -> dict[str, Column]:
    """Required plain leaves (presence only; empty text passes)."""
    return {
        "TrxNum": P.TRX_NUM,
        "PolicyNumber": P.POL["PolicyNumber"],
        "ModalPrem": P.PRM["ModalPrem"],
        "PolicyYear": P.RES["PolicyYear"],
        "AmtProcessed": P.RES["AmtProcessed"],
        "NetAmtApplied": P.RES["NetAmtApplied"],
        "MVAAmount": P.RES["MVAAmount"],
        "OverShortPayment": P.RES["OverShortPayment"],
        "TotalFederalWithholding": P.RES["TotalFederalWithholding"],
        "TotalStateWithholding": P.RES["TotalStateWithholding"],
        "CumPremium": P.RES["CumPremium"],
        "CommissionWithheld": P.CASH["CommissionWithheld"],
    }


def required_coverage_text() -> dict[str, Column]:
    """Required leaves of the coverage block, checked when it occurs exactly once."""
    return {
        "PlanCode": P.COV["PlanCode"],
        "IssueAge": P.COV["IssueAge"],
    }


def required_coded() -> dict[str, Column]:
    """Required coded elements: code attribute and non-empty text."""
    return {
        "TrxTypeID": P.TRX["TrxTypeID"],
        "QualifiedCode": P.POL["QualifiedCode"],
        "IssueState": P.POL["IssueState"],
        "LOB": P.POL["LOB"],
        "Status": P.POL["Status"],
        "PaymentMode": P.PRM["PaymentMode"],
        "LastPolicyStatus": P.RES["LastPolicyStatus"],
    }


def required_text_only() -> dict[str, Column]:
    """Coded element of which only the text is read: non-empty text."""
    return {"Qualified": P.POL["Qualified"]}


COVERAGE_DATES = ("IssueDate", "MatureExpiryDate")


def _empty(c: Column) -> Column:
    return F.coalesce(c, F.lit("")) == ""


# Blocks of the event (keys of feedflat.plans.paths.BLOCKS) that
# event_rules reads; a job that only validates parses just these.
EVENT_RULE_BLOCKS = ("TRX_NUM", "POL", "COVERS", "PRM", "CASH_DETAILS", "TRX", "RES")


@per_session
def event_rules() -> list[Rule]:
    """Every check of a well-formed event, as (reason, fails) pairs."""
    n_cover = one_or_many(P.COVERS)
    # What an absent header would hold is missing too; of several, none is read.
    single_cover = n_cover <= 1
    rules: list[Rule] = []
    for name, c in required_text().items():
        rules.append((missing(name), c.isNull()))
    rules.append((missing("PolicyCovHdr"), n_cover == 0))
    rules.append(("repeated:PolicyCovHdr", n_cover > 1))
    for name, c in required_coverage_text().items():
        rules.append((missing(name), single_cover & c.isNull()))
    for name, c in required_coded().items():
        rules.append((missing(name), c.isNull() | c["_code"].isNull() | _empty(c["_VALUE"])))
    for name, c in required_text_only().items():
        rules.append((missing(name), c.isNull() | _empty(c["_VALUE"])))
    for name, c in P.DATE_FIELDS.items():
        applies = single_cover if name in COVERAGE_DATES else F.lit(True)
        rules.append((missing(name), applies & c.isNull()))
        rules.append((bad_date(name), applies & c.isNotNull() & P.NORMALIZED_DATES[name].isNull()))
    cum = P.RES["CumInterest"]
    rules.append((missing("CumInterest"), cum.isNull()))
    rules.append(("bad_number:CumInterest", cum.isNotNull() & P.CUM_INTEREST_VALUE.isNull()))
    return rules


def type_code_rule() -> Rule:
    return (NO_TYPE_CODE, P.TYPE_CODE.isNull())


def allocation_rule() -> Rule:
    return (NO_ALLOCATION, one_or_many(P.ALLOCATIONS) == 0)
