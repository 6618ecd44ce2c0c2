"""Plain-Python versions of the feed rules, used as the expected answer.

Each function walks the records one by one with ElementTree and the standard
library, written straight from the rules rather than from the Spark code, so
that the two can be compared row by row.
"""

from __future__ import annotations

import math
import re
import xml.etree.ElementTree as ET
from datetime import date

SENTINEL = "00000000"
DATE_ELEMENTS = {
    "ProcessedDate": "PolicyHdr/TrxHdr/TrxHdrData/TrxHdrData/ProcessedDate",
    "EffectiveDate": "PolicyHdr/TrxHdr/TrxHdrData/TrxHdrData/EffectiveDate",
    "ReversalDate": "PolicyHdr/TrxHdr/TrxHdrData/TrxHdrData/ReversalDate",
    "PolicyEffDate": "PolicyHdr/PolicyHdrData/PolicyHdrData/PolicyEffDate",
    "TimeStamp": "PolicyHdr/PolicyHdrData/PolicyHdrData/TimeStamp",
    "IssueDate": "COV/IssueDate",
    "MatureExpiryDate": "COV/MatureExpiryDate",
}
POL = "PolicyHdr/PolicyHdrData/PolicyHdrData/"
RES = "PolicyHdr/TrxHdr/TrxRes/TrxResData/TrxResData/"
TRX = "PolicyHdr/TrxHdr/TrxHdrData/TrxHdrData/"
PRM = "PolicyHdr/PolicyPremValues/PolicyPremValuesData/PolicyPremValuesData/"
ALLOC = "PolicyHdr/PolicyFundAlloc/PolicyFundAllocFundAllocationHdr/FundAllocationHdr/FundAllocationDtl"


# ------------------------------------------------------------------ parsing


def parse(payload: str):
    try:
        root = ET.fromstring(payload)
    except ET.ParseError:
        return None
    return root if root.tag == "CommissionableEvent" else None


def current(rows):
    """rows: (file_name, record_no, landed_at, payload). Latest landing per file, copies once."""
    latest = {}
    for f, _, la, _ in rows:
        latest[f] = max(latest.get(f, la), la)
    out = {}
    for f, r, la, p in rows:
        if la == latest[f]:
            out[(f, r)] = (f, r, la, p)
    return sorted(out.values())


def find(root, path):
    if path.startswith("COV/"):
        covs = root.findall("PolicyHdr/PolicyCovHdr")
        if len(covs) != 1:
            return None
        return covs[0].find("PolicyCovHdrData/PolicyCovHdrData/" + path[4:])
    return root.find(path)


def text(e):
    return None if e is None else (e.text or "")


def code(e):
    return None if e is None else e.get("code")


def desc(e):
    """Text when the code attribute exists, else None."""
    if e is None or e.get("code") is None:
        return None
    return e.text or ""


# ------------------------------------------------------------------ scalars

_COMPACT = re.compile(r"(\d{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12]\d|0[1-9]|[1-9])")
_SLASH = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})")
_ISO = re.compile(
    r"(\d{4})-(\d{1,2})-(\d{1,2})(?:T(?:2[0-3]|[01]?\d):[0-5]?\d:[0-5]?\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:2[0-3]|[01]\d):?[0-5]\d)?)?"
)


def normalize_date(v):
    if v is None:
        return None
    if v.startswith("1900"):
        return SENTINEL
    if len(v) == 27:
        v = v[:-1]
    ymd = None
    m = _COMPACT.fullmatch(v)
    if m and v.isascii():
        ymd = (int(m[1]), int(m[2]), int(m[3]))
    m = _SLASH.fullmatch(v) if ymd is None else None
    if m and v.isascii():
        y = int(m[3])
        if len(m[3]) == 2:
            y += 2000 if y < 69 else 1900
        ymd = (y, int(m[1]), int(m[2]))
    m = _ISO.fullmatch(v) if ymd is None else None
    if m and v.isascii():
        ymd = (int(m[1]), int(m[2]), int(m[3]))
    if ymd is None:
        return None
    try:
        d = date(*ymd)
    except ValueError:
        return None
    return f"{d.year:04d}{d.month:02d}{d.day:02d}"


_NUM = re.compile(r"[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))")


def read_number(raw):
    if raw is None:
        return None
    s = raw.strip()
    if not _NUM.fullmatch(s):
        return None
    return float(s)


def sign_split(raw):
    x = read_number(raw)
    if x is None:
        return None, None
    if math.isnan(x):
        return "", ""
    return (repr(x), "") if x < 0 else ("", repr(x))


def zero_pad(c):
    c = c or ""
    return c.rjust(8, "0")


def reclassify(root):
    raw = code(root.find(TRX + "TrxTypeID"))
    tdesc = text(root.find(TRX + "TrxTypeID")) or ""
    cash = root.findall("PolicyHdr/TrxHdr/TrxHdrCashDtl")
    pay = text(cash[0].find("CashDtl/CashDtlData/CashDtlData/PaymentType")) if len(cash) == 1 else None
    qual = text(root.find(POL + "Qualified"))
    req = text(root.find("PolicyHdr/TrxHdr/TrxHdrDisburse/TrxHdrDisburseData/TrxHdrDisburseData/RequestType"))
    if raw == "PP" and pay is not None and pay.strip() == "New Money" and qual is not None and qual.strip() == "True":
        return "PP - TRUE - NEW MONEY", "Premium - True - New Money"
    if raw == "SYWD" and req == "RMD":
        return "SYWD-RDM", "SYWD-RDM"
    return raw, tdesc


def owner_state(root):
    for m in root.findall("PolicyHdr/PolicyHdrPartyRole"):
        rt = m.find("Role/RoleData/RoleData/RoleType")
        t = text(rt)
        if t is not None and t.lower() == "owner":
            st = m.find("Party/PartyAddress/Address/AddressData/AddressData/AddressState")
            return code(st) or "", desc(st) or ""
    return "", ""


# ------------------------------------------------------------------ validation

REQUIRED_TEXT = {
    "TrxNum": "TrxNum", "PolicyNumber": POL + "PolicyNumber", "ModalPrem": PRM + "ModalPrem",
    "PolicyYear": RES + "PolicyYear", "AmtProcessed": RES + "AmtProcessed", "NetAmtApplied": RES + "NetAmtApplied",
    "MVAAmount": RES + "MVAAmount", "OverShortPayment": RES + "OverShortPayment",
    "TotalFederalWithholding": RES + "TotalFederalWithholding", "TotalStateWithholding": RES + "TotalStateWithholding",
    "CumPremium": RES + "CumPremium",
}
REQUIRED_CODED = {
    "TrxTypeID": TRX + "TrxTypeID", "QualifiedCode": POL + "QualifiedCode", "IssueState": POL + "IssueState",
    "LOB": POL + "LOB", "Status": POL + "Status", "PaymentMode": PRM + "PaymentMode",
    "LastPolicyStatus": RES + "LastPolicyStatus",
}


def failures(root):
    out = set()
    for n, p in REQUIRED_TEXT.items():
        if root.find(p) is None:
            out.add(f"missing:{n}")
    cash = root.findall("PolicyHdr/PolicyHdrCashDtl")
    if not cash or cash[0].find("CashDtl/CashDtlData/CashDtlData/CommissionWithheld") is None:
        out.add("missing:CommissionWithheld")
    covs = root.findall("PolicyHdr/PolicyCovHdr")
    if len(covs) == 0:
        out.add("missing:PolicyCovHdr")
    if len(covs) > 1:
        out.add("repeated:PolicyCovHdr")
    if len(covs) <= 1:
        for n in ("PlanCode", "IssueAge"):
            if find(root, "COV/" + n) is None:
                out.add(f"missing:{n}")
    for n, p in REQUIRED_CODED.items():
        e = root.find(p)
        if e is None or e.get("code") is None or not (e.text or ""):
            out.add(f"missing:{n}")
    q = root.find(POL + "Qualified")
    if q is None or not (q.text or ""):
        out.add("missing:Qualified")
    for n, p in DATE_ELEMENTS.items():
        if p.startswith("COV/") and len(covs) > 1:
            continue
        e = find(root, p)
        if e is None:
            out.add(f"missing:{n}")
        elif normalize_date(text(e)) is None:
            out.add(f"bad_date:{n}")
    ci = root.find(RES + "CumInterest")
    if ci is None:
        out.add("missing:CumInterest")
    elif read_number(text(ci)) is None:
        out.add("bad_number:CumInterest")
    return out


def latest_files(feed_files):
    """file_name -> (landed_at, src_sys, landings)."""
    out = {}
    for f, la, s in feed_files:
        if f not in out or la > out[f][0]:
            out[f] = (la, s, out.get(f, (None, None, 0))[2])
        out[f] = (out[f][0], out[f][1], out[f][2] + 1)
    return out


def allowed_pairs(codes, feed_files):
    systems = {s for _, _, s in feed_files if s is not None}
    return {(s, c) for c, s in codes if s is not None and s in systems}


def classify(rows, feed_files, codes):
    """(file_name, record_no) -> (status, reasons, root, src_sys)."""
    files = latest_files(feed_files)
    allowed = allowed_pairs(codes, feed_files)
    out = {}
    for f, r, la, p in current(rows):
        root = parse(p)
        if root is None:
            out[(f, r)] = ("rejected", ["malformed"], None, None)
            continue
        src = files.get(f, (None, None, 0))[1]
        tc = code(root.find(TRX + "TrxTypeID"))
        fails = failures(root)
        if tc is None:
            fails.add("no_type_code")
        if not root.findall(ALLOC):
            fails.add("no_allocation")
        if tc is None:
            status = "rejected"
        elif (src, tc) not in allowed:
            status = "skipped"
        elif fails:
            status = "rejected"
        else:
            status = "emitted"
        out[(f, r)] = (status, sorted(fails), root, src)
    return out
