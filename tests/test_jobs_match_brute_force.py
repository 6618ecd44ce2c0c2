"""Every record-level job against a plain-Python reading of the same tables."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

import pytest

from feedflat import jobs
from feedflat.plans.extract import PLACEHOLDER_NAMES
from tests import brute as B
from tests.conftest import load_rows


@pytest.fixture(scope="module")
def feed(tables_dir):
    return read_feed(tables_dir)


def read_feed(tables_dir):
    events = [(r["file_name"], r["record_no"], r["landed_at"], r["payload"]) for r in load_rows(tables_dir, "commission_events")]
    files = [(r["file_name"], r["landed_at"], r["src_sys"]) for r in load_rows(tables_dir, "feed_files")]
    codes = [(r["fin_trans_cd"], r["src_sys"]) for r in load_rows(tables_dir, "fin_trans_val")]
    overrides = load_rows(tables_dir, "trx_overrides")
    classified = B.classify(events, files, codes)
    return {"events": events, "files": files, "codes": codes, "overrides": overrides, "classified": classified}


def got(spark, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    rows = df.collect()
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), df.columns


def check(spark, tables_dir, name, expected):
    actual, _ = got(spark, tables_dir, name)
    expected = Counter(expected)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, f"{name}: missing {list(missing)[:5]} extra {list(extra)[:5]}"


def readable(feed):
    for (f, r), (status, reasons, root, src) in sorted(feed["classified"].items()):
        if root is not None:
            yield f, r, root, status


def test_current_feed_records(spark, tables_dir, feed):
    check(spark, tables_dir, "current_feed_records", B.current(feed["events"]))


def test_xml_record_scan(spark, tables_dir, feed):
    exp = []
    for f, r, la, p in B.current(feed["events"]):
        root = B.parse(p)
        if root is None:
            exp.append((f, r, False, None, None, None, None, None, None, None))
            continue
        n_res = sum(
            len(h.findall("FundResultsHdr/FundResultsDtl"))
            for h in root.findall("PolicyHdr/TrxHdr/TrxRes/TrxResFundResultsHdr")
        )
        exp.append((
            f, r, True, B.text(root.find("TrxNum")), B.text(root.find(B.POL + "PolicyNumber")),
            B.code(root.find(B.TRX + "TrxTypeID")), len(root.findall(B.ALLOC)), n_res,
            len(root.findall("PolicyHdr/PolicyHdrPartyRole")), len(root.findall("PolicyHdr/PolicyHdrCashDtl")),
        ))
    check(spark, tables_dir, "xml_record_scan", exp)


def test_lookup_filter(spark, tables_dir, feed):
    check(spark, tables_dir, "lookup_filter", B.allowed_pairs(feed["codes"], feed["files"]))


def test_event_status(spark, tables_dir, feed):
    exp = []
    for (f, r), (status, _, root, _) in feed["classified"].items():
        exp.append((f, r, B.text(root.find("TrxNum")) if root is not None else None, status))
    check(spark, tables_dir, "event_status", exp)


def test_rejected_records(spark, tables_dir, feed):
    exp = []
    for (f, r), (status, reasons, root, _) in feed["classified"].items():
        if status == "rejected":
            exp.append((f, r, B.text(root.find("TrxNum")) if root is not None else None, tuple(reasons)))
    check(spark, tables_dir, "rejected_records", exp)


def test_required_field_filter(spark, tables_dir, feed):
    exp = []
    for f, r, root, _ in readable(feed):
        fails = B.failures(root)
        if not fails:
            exp.append((f, r, B.text(root.find("TrxNum"))))
    check(spark, tables_dir, "required_field_filter", exp)


def test_allowlist_semi_join(spark, tables_dir, feed):
    exp = []
    for (f, r), (status, _, root, src) in feed["classified"].items():
        if root is not None and status != "skipped":
            tc = B.code(root.find(B.TRX + "TrxTypeID"))
            if tc is not None:
                exp.append((f, r, src, tc))
    check(spark, tables_dir, "allowlist_semi_join", exp)


def test_normalize_date(spark, tables_dir, feed):
    exp = []
    for f, r, root, _ in readable(feed):
        for name, path in B.DATE_ELEMENTS.items():
            e = B.find(root, path)
            if e is not None:
                exp.append((f, r, name, B.text(e), B.normalize_date(B.text(e))))
    check(spark, tables_dir, "normalize_date", exp)


def test_reversal_flags(spark, tables_dir, feed):
    exp = []
    for f, r, root, _ in readable(feed):
        raw = B.text(root.find(B.TRX + "ReversalDate"))
        if raw is None:
            continue
        n = B.normalize_date(raw)
        ind = "N" if raw.startswith("1900") or n is None else "R"
        cd = "N" if n is None or n == B.SENTINEL or n.startswith("1900") else "R"
        d = "No, It is not a reversal" if ind == "N" else "Yes, It is a Reversal"
        exp.append((f, r, raw, cd, ind, d))
    check(spark, tables_dir, "reversal_flags", exp)


def test_reclassify_transaction(spark, tables_dir, feed):
    exp = []
    for f, r, root, _ in readable(feed):
        raw = B.code(root.find(B.TRX + "TrxTypeID"))
        if raw is not None:
            exp.append((f, r, raw, *B.reclassify(root)))
    check(spark, tables_dir, "reclassify_transaction", exp)


def test_zero_pad_fund_code(spark, tables_dir, feed):
    exp = []
    for f, r, root, _ in readable(feed):
        for i, a in enumerate(root.findall(B.ALLOC), 1):
            c = B.code(a.find("FundAllocationDtlData/FundAllocationDtlData/Fund"))
            exp.append((f, r, i, c, B.zero_pad(c)))
    check(spark, tables_dir, "zero_pad_fund_code", exp)


def test_explode_fund_allocations(spark, tables_dir, feed):
    exp = []
    for f, r, root, _ in readable(feed):
        for i, a in enumerate(root.findall(B.ALLOC), 1):
            d = a.find("FundAllocationDtlData/FundAllocationDtlData")
            fund = d.find("Fund") if d is not None else None
            amt = d.find("Amount") if d is not None else None
            exp.append((
                f, r, i, B.text(root.find("TrxNum")), B.text(root.find(B.POL + "PolicyNumber")),
                B.code(fund), B.text(fund), B.text(amt),
            ))
    check(spark, tables_dir, "explode_fund_allocations", exp)


def test_sign_split_interest(spark, tables_dir, feed):
    exp = []
    for f, r, root, _ in readable(feed):
        raw = B.text(root.find(B.RES + "CumInterest"))
        if raw is not None:
            exp.append((f, r, raw, B.read_number(raw) is not None, *B.sign_split(raw)))
    check(spark, tables_dir, "sign_split_interest", exp)


def test_owner_residence_state(spark, tables_dir, feed):
    check(spark, tables_dir, "owner_residence_state", [(f, r, *B.owner_state(root)) for f, r, root, _ in readable(feed)])


def test_first_cash_commission(spark, tables_dir, feed):
    exp = []
    for f, r, root, _ in readable(feed):
        cash = root.findall("PolicyHdr/PolicyHdrCashDtl")
        cw = B.text(cash[0].find("CashDtl/CashDtlData/CashDtlData/CommissionWithheld")) if cash else None
        exp.append((f, r, len(cash), cw))
    check(spark, tables_dir, "first_cash_commission", exp)


CODED = {
    "QualifiedCode": B.POL + "QualifiedCode", "IssueState": B.POL + "IssueState", "LOB": B.POL + "LOB",
    "Status": B.POL + "Status", "ReplacementType": B.POL + "ReplacementType",
    "PaymentMode": B.PRM + "PaymentMode", "TrxTypeID": B.TRX + "TrxTypeID",
    "LastPolicyStatus": B.RES + "LastPolicyStatus",
}


def test_coded_element_pairs(spark, tables_dir, feed):
    exp = []
    for f, r, root, _ in readable(feed):
        for name, path in CODED.items():
            for i, e in enumerate(root.findall(path), 1):
                exp.append((f, r, name, i, B.code(e), B.desc(e)))
    check(spark, tables_dir, "coded_element_pairs", exp)


def emitted(feed):
    for f, r, root, status in readable(feed):
        if status == "emitted":
            yield f, r, root


def _identity(root):
    cd, desc = B.reclassify(root)
    q = B.text(root.find(B.POL + "Qualified"))
    return {
        "POLICY_NUMBER": B.text(root.find(B.POL + "PolicyNumber")), "TRANS_SEQ_NUM": B.text(root.find("TrxNum")),
        "TRANS_CD": cd, "TRANS_CD_DESC": desc, "QUAL_NON_QUAL_IND": "N" if q == "False" else "Y",
        "QUAL_NON_QUAL_IND_DESC": q, "PLAN_CODE": B.text(B.find(root, "COV/PlanCode")),
        "ISS_AGE": B.text(B.find(root, "COV/IssueAge")), "POLICY_DUR": B.text(root.find(B.RES + "PolicyYear")),
        "1035_EXCHG_IND": "Y" if cd == "1035EP" else "N",
        "1035_EXCHG_IND_DESC": "Policy is a 1035 Exchange" if cd == "1035EP" else "Policy is not a 1035 Exchange",
    }


def test_extract_event_identity(spark, tables_dir, feed):
    exp = [(f, r, *_identity(root).values()) for f, r, root in emitted(feed)]
    check(spark, tables_dir, "extract_event_identity", exp)


def _dates(root):
    n = {k: B.normalize_date(B.text(B.find(root, p))) for k, p in B.DATE_ELEMENTS.items()}
    raw = B.text(root.find(B.TRX + "ReversalDate"))
    rv = n["ReversalDate"]
    ind = "N" if raw.startswith("1900") or rv is None else "R"
    cd = "N" if rv is None or rv == B.SENTINEL or rv.startswith("1900") else "R"
    return {
        "TRANS_PROCESSED_DATE": n["ProcessedDate"], "TRANS_EFFECTIVE_DATE": n["EffectiveDate"],
        "REVERSAL_DATE": rv, "TRANS_RVSL_CD": cd, "REVERSAL_INDICATOR": ind,
        "TRANS_RVSL_CD_DESC": "No, It is not a reversal" if ind == "N" else "Yes, It is a Reversal",
        "POLICY_EFF_DT": n["PolicyEffDate"], "LAST_STAT_CHG_DT": n["TimeStamp"],
        "ANUIT_COMMENCEMNT_DT": n["MatureExpiryDate"], "POLICY_ISS_DT": n["IssueDate"],
        "PROC_YRMO": n["ProcessedDate"][:4],
    }


def test_extract_event_dates(spark, tables_dir, feed):
    exp = [(f, r, *_dates(root).values()) for f, r, root in emitted(feed)]
    check(spark, tables_dir, "extract_event_dates", exp)


def _pair(e):
    return (B.code(e) or "", B.desc(e) or "")


def _disb(root):
    d = root.findall("PolicyHdr/DisbHdr/DisbDtl")
    return d[0].find("DisbDtlData/DisbDtlData") if len(d) == 1 else None


def _codes(root):
    d = _disb(root)
    rep = root.find(B.POL + "ReplacementType")
    rep_desc = rep.text if rep is not None and rep.get("code") is not None and rep.text else "NOT AVAILABLE"
    pairs = {
        "LN_OF_BUS_CD": _pair(root.find(B.POL + "QualifiedCode")), "ST": _pair(root.find(B.POL + "IssueState")),
        "PRIOR_POLICY_STAT": _pair(root.find(B.RES + "LastPolicyStatus")), "PREM_TYP": _pair(root.find(B.POL + "LOB")),
        "POLICY_STAT": _pair(root.find(B.POL + "Status")), "PAYOUT_MODE_CD": _pair(root.find(B.PRM + "PaymentMode")),
        "DSBRSMNT_IND": _pair(d.find("DestinationType") if d is not None else None),
        "REPLC_TYP_CD": (B.code(rep) or "", rep_desc), "RESDNT_ST": B.owner_state(root),
    }
    return {column: v for name, pair in pairs.items() for column, v in zip((name, f"{name}_DESC"), pair)}


def test_extract_policy_codes(spark, tables_dir, feed):
    exp = [(f, r, *_codes(root).values()) for f, r, root in emitted(feed)]
    check(spark, tables_dir, "extract_policy_codes", exp)


def _t(e):
    return B.text(e) or ""


def _amounts(root):
    d = _disb(root)
    disb = _t(d.find("DisbAmt")) if d is not None else ""
    hdrs = root.findall("PolicyHdr/TrxHdr/TrxRes/TrxResFundResultsHdr")
    bal = _t(hdrs[0].find("FundResultsHdr/FundResultsHdrData/FundResultsHdrData/FundBalance")) if len(hdrs) == 1 else ""
    cash = root.findall("PolicyHdr/PolicyHdrCashDtl")
    loss, profit = B.sign_split(B.text(root.find(B.RES + "CumInterest")))

    def res(n):
        return _t(root.find(B.RES + n))

    return {
        "BLLG_MODAL_PREM": _t(root.find(B.PRM + "ModalPrem")), "DSBRSMNT_AMT": disb, "GROS_AMT": res("AmtProcessed"),
        "NET_AMT": res("NetAmtApplied"), "TOT_MKT_VAL_ADJMT": res("MVAAmount"), "CHK_AMT": disb,
        "AMT_FROM_MIN_SURNDR_BENF": res("OverShortPayment"), "FLAT_FEE": _t(d.find("MailCharge")) if d is not None else "",
        "TRANS_AMT": _t(root.find("PolicyHdr/TrxHdr/TrxHdrPaymt/TrxHdrPaymtData/TrxHdrPaymtData/AmountRequested")),
        "DPST_RETAIN_AGENT_1_AMT": _t(cash[0].find("CashDtl/CashDtlData/CashDtlData/CommissionWithheld")),
        "TOTAL_FED_WITHHOLDING": res("TotalFederalWithholding"), "TOTAL_STATE_WITHHOLDING": res("TotalStateWithholding"),
        "DTH_CLM_DTH_CLM_INT_AMT": res("StatutoryInterest"), "CNCL_FREE_LOOK_INVST_LOSS": loss, "INVST_PROFIT": profit,
        "CNCL_FREE_LOOK_TOT_NET_PREM": res("CumPremium"), "DTH_CLM_SEC_PAYEE_CHK_AMT": disb, "FUND_AMOUNT": bal,
        "FUND_AMT_SURR": res("GrossSurrValue"), "FUND_NET_PREM": bal, "FUND_SURR_PEN": res("SurrenderCharge"),
    }


def test_extract_amount_columns(spark, tables_dir, feed):
    exp = [(f, r, *_amounts(root).values()) for f, r, root in emitted(feed)]
    check(spark, tables_dir, "extract_amount_columns", exp)


FUND_COLUMNS = ("FUND_NUMBER", "FUND_NAME", "FUND_ALLOC_AMT", "FUND_TYP_CD", "FUND_TYP_CD_DESC", "FUND_GAIN", "FUND_LOSS",
                "FUND_ADMIN_FEE")


def fund_lines(root):
    allocs = root.findall(B.ALLOC)
    hdrs = root.findall("PolicyHdr/TrxHdr/TrxRes/TrxResFundResultsHdr")
    results = hdrs[0].findall("FundResultsHdr/FundResultsDtl") if len(hdrs) == 1 else []
    guard = (len(allocs) == 1) == (len(results) == 1)
    for i, a in enumerate(allocs, 1):
        d = a.find("FundAllocationDtlData/FundAllocationDtlData")
        fund = d.find("Fund") if d is not None else None
        res = results[i - 1].find("FundResultsDtlData/FundResultsDtlData") if guard and i <= len(results) else None
        ft = res.find("FundType") if res is not None else None
        gl = _t(res.find("GainLoss")) if res is not None else ""
        fee = _t(res.find("IndexFee")) if res is not None else ""
        yield i, (
            B.zero_pad(B.code(fund)), B.desc(fund) or "", _t(d.find("Amount")) if d is not None else "",
            B.code(ft) or "", B.desc(ft) or "", gl, gl, fee,
        )


def test_extract_fund_lines(spark, tables_dir, feed):
    exp = [(f, r, i, *line) for f, r, root in emitted(feed) for i, line in fund_lines(root)]
    check(spark, tables_dir, "extract_fund_lines", exp)


def test_positional_fund_results(spark, tables_dir, feed):
    exp = [(f, r, i, *line[3:]) for f, r, root in emitted(feed) for i, line in fund_lines(root)]
    check(spark, tables_dir, "positional_fund_results", exp)


def test_allowed_fund_allocations(spark, tables_dir, feed):
    exp = []
    for (f, r), (status, _, root, _) in feed["classified"].items():
        if root is None or status == "skipped":
            continue
        tc = B.code(root.find(B.TRX + "TrxTypeID"))
        if tc is None:
            continue
        pd = B.normalize_date(B.text(root.find(B.TRX + "ProcessedDate")))
        for i, a in enumerate(root.findall(B.ALLOC), 1):
            c = B.code(a.find("FundAllocationDtlData/FundAllocationDtlData/Fund"))
            exp.append((f, r, i, B.text(root.find("TrxNum")), tc, pd, B.zero_pad(c)))
    check(spark, tables_dir, "allowed_fund_allocations", exp)


def _winning_overrides(feed):
    win = {}
    for o in feed["overrides"]:
        k = o["trans_seq_num"]
        if k not in win or (o["entered_at"], o["override_id"]) > (win[k]["entered_at"], win[k]["override_id"]):
            win[k] = o
    return win


def test_keyed_overrides(spark, tables_dir, feed):
    win = _winning_overrides(feed)
    exp = []
    for f, r, root in emitted(feed):
        t = B.text(root.find("TrxNum"))
        if t not in win:
            continue
        o = win[t]
        dates = _dates(root)
        base = {
            "plan_code": B.text(B.find(root, "COV/PlanCode")), "iss_age": B.text(B.find(root, "COV/IssueAge")),
            "policy_eff_dt": dates["POLICY_EFF_DT"], "proc_yrmo": dates["PROC_YRMO"],
            "policy_iss_dt": dates["POLICY_ISS_DT"],
        }
        exp.append((f, r, t, *[o[k] if o[k] is not None else v for k, v in base.items()]))
    check(spark, tables_dir, "keyed_overrides", exp)


def expected_extract(feed):
    """(file_name, record_no, fund_pos) -> the extract's row, by column."""
    win = _winning_overrides(feed)
    exp = {}
    for f, r, root in emitted(feed):
        row = _identity(root) | _dates(root) | _codes(root) | _amounts(root) | {"GAIN_AMT": "0", "LOSS_AMT": "0"}
        for name in ("PLAN_CODE", "ISS_AGE", "POLICY_EFF_DT", "PROC_YRMO", "POLICY_ISS_DT"):
            corrected = win.get(row["TRANS_SEQ_NUM"], {}).get(name.lower())
            row[name] = row[name] if corrected is None else corrected
        for name in PLACEHOLDER_NAMES:
            row |= {name: "NULL", f"{name}_DESC": "NOT AVAILABLE"}
        for i, line in fund_lines(root):
            exp[f, r, i] = row | dict(zip(FUND_COLUMNS, line))
    return exp


def test_transaction_fund_extract(spark, tables_dir, feed):
    exp = expected_extract(feed)
    rows = jobs.transaction_fund_extract(spark, tables_dir).collect()
    assert len(rows) == len(exp) and len(rows[0]) == 3 + 143
    for got_row in map(lambda x: x.asDict(), rows):
        key = tuple(got_row.pop(k) for k in ("file_name", "record_no", "fund_pos"))
        assert got_row == exp[key], key


def test_source_ordered_fund_lines(spark, tables_dir, feed):
    lines = sorted((f, r, i, B.text(root.find("TrxNum")), line[0]) for f, r, root in emitted(feed) for i, line in fund_lines(root))
    check(spark, tables_dir, "source_ordered_fund_lines", [(n, *line) for n, line in enumerate(lines, 1)])


def test_late_processed_events(spark, tables_dir, feed):
    files = B.latest_files(feed["files"])
    per_batch = {}
    for f, r, root in emitted(feed):
        la, src, _ = files.get(f, (None, None, 0))
        m = re.match(r"^[a-zA-Z]*_([0-9]{8})", f)
        if src is None or m is None:
            continue
        d = B.normalize_date(B.text(root.find(B.TRX + "ProcessedDate")))
        key = (m.group(1), src)
        e, late, mx = per_batch.get(key, (0, 0, None))
        lag = None
        if d != B.SENTINEL:
            lag = (datetime.strptime(m.group(1), "%Y%m%d") - datetime.strptime(d, "%Y%m%d")).days
        per_batch[key] = (e + 1, late + (1 if lag is not None and lag > 7 else 0),
                          lag if mx is None else (mx if lag is None else max(mx, lag)))
    check(spark, tables_dir, "late_processed_events", [(*k, *v) for k, v in per_batch.items()])
