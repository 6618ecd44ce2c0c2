"""Hand-built events for each rule and odd shape, run through the jobs.

All records, names and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedflat import jobs

LANDED = dt.datetime(2023, 3, 1, 8, 0, 0)
FILE = "AnxCommExtract_20230301000000.txt"


def coded(tag, code, text):
    attr = "" if code is None else f' code="{code}"'
    return f"<{tag}{attr}>{text}</{tag}>"


def event(
    trx="1001", type_code="PW", type_text="Partial Withdrawal", qualified="True", payment_type=None,
    request_type=None, processed="2023-02-16T06:10:22+00:00", reversal="1900-01-01", cum_interest="-12.50",
    covers=1, plan_code="<PlanCode>FA200</PlanCode>", allocations=(("105", "100.00"),), results=(("V", "1.5", "0.1"),),
    roles=(("Owner", "TX"),), replacement=coded("ReplacementType", "INT", "Internal"), cash=("271.77",),
):
    cov = (
        "<PolicyCovHdr><PolicyCovHdrData><PolicyCovHdrData>" + plan_code + "<IssueAge>19</IssueAge>"
        "<IssueDate>1989-03-08T00:00:00</IssueDate><MatureExpiryDate>2063-09-11</MatureExpiryDate>"
        "</PolicyCovHdrData></PolicyCovHdrData></PolicyCovHdr>"
    ) * covers
    role_xml = "".join(
        "<PolicyHdrPartyRole><Role><RoleData><RoleData>"
        + ("" if r is None else coded("RoleType", "R", r))
        + "</RoleData></RoleData></Role><Party><PartyAddress><Address><AddressData><AddressData>"
        + coded("AddressState", s, s + " state")
        + "</AddressData></AddressData></Address></PartyAddress></Party></PolicyHdrPartyRole>"
        for r, s in roles
    )
    cash_xml = "".join(
        "<PolicyHdrCashDtl><CashDtl><CashDtlData><CashDtlData>"
        + ("" if c is None else f"<CommissionWithheld>{c}</CommissionWithheld>")
        + "</CashDtlData></CashDtlData></CashDtl></PolicyHdrCashDtl>"
        for c in cash
    )
    alloc_xml = "".join(
        "<FundAllocationDtl><FundAllocationDtlData><FundAllocationDtlData>"
        + ("" if f is None else coded("Fund", f, f"Fund {f}"))
        + ("" if a is None else f"<Amount>{a}</Amount>")
        + "</FundAllocationDtlData></FundAllocationDtlData></FundAllocationDtl>"
        for f, a in allocations
    )
    res_xml = "".join(
        "<FundResultsDtl><FundResultsDtlData><FundResultsDtlData>" + coded("FundType", t, t + " type")
        + f"<GainLoss>{g}</GainLoss><IndexFee>{i}</IndexFee></FundResultsDtlData></FundResultsDtlData></FundResultsDtl>"
        for t, g, i in results
    )
    tcash = (
        "" if payment_type is None else
        "<TrxHdrCashDtl><CashDtl><CashDtlData><CashDtlData>" + coded("PaymentType", "NEW", payment_type)
        + "</CashDtlData></CashDtlData></CashDtl></TrxHdrCashDtl>"
    )
    tdisb = (
        "" if request_type is None else
        "<TrxHdrDisburse><TrxHdrDisburseData><TrxHdrDisburseData>" + coded("RequestType", "R", request_type)
        + "</TrxHdrDisburseData></TrxHdrDisburseData></TrxHdrDisburse>"
    )
    type_xml = "" if type_code == "absent" else coded("TrxTypeID", type_code, type_text)
    return (
        f"<CommissionableEvent><TrxNum>{trx}</TrxNum><PolicyHdr><PolicyHdrData><PolicyHdrData>"
        "<PolicyNumber>AN0000000061</PolicyNumber>" + coded("Qualified", "QI", qualified)
        + coded("QualifiedCode", "ROTH", "Roth IRA") + coded("IssueState", "NC", "North Carolina")
        + coded("LOB", "SPIA", "Single Premium") + coded("Status", "A", "Active")
        + "<PolicyEffDate>1989-01-25</PolicyEffDate><TimeStamp>2022-03-16T03:47:55.7700746</TimeStamp>"
        + replacement + "</PolicyHdrData></PolicyHdrData>" + cov
        + "<PolicyPremValues><PolicyPremValuesData><PolicyPremValuesData><ModalPrem>007.10</ModalPrem>"
        + coded("PaymentMode", "A", "Annual") + "</PolicyPremValuesData></PolicyPremValuesData></PolicyPremValues>"
        + role_xml + cash_xml
        + "<PolicyFundAlloc><PolicyFundAllocFundAllocationHdr><FundAllocationHdr>" + alloc_xml
        + "</FundAllocationHdr></PolicyFundAllocFundAllocationHdr></PolicyFundAlloc>"
        + "<TrxHdr><TrxHdrData><TrxHdrData>" + type_xml
        + f"<ProcessedDate>{processed}</ProcessedDate><EffectiveDate>2023-02-08</EffectiveDate>"
        + f"<ReversalDate>{reversal}</ReversalDate></TrxHdrData></TrxHdrData>" + tcash + tdisb
        + "<TrxRes><TrxResData><TrxResData>" + coded("LastPolicyStatus", "S", "Suspended")
        + "<PolicyYear>8</PolicyYear><AmtProcessed>2803.78</AmtProcessed><NetAmtApplied>2544.02</NetAmtApplied>"
        + "<MVAAmount>-40.38</MVAAmount><OverShortPayment>0.00</OverShortPayment>"
        + "<TotalFederalWithholding>0.00</TotalFederalWithholding><TotalStateWithholding>0.00</TotalStateWithholding>"
        + f"<CumInterest>{cum_interest}</CumInterest><CumPremium>46135.48</CumPremium></TrxResData></TrxResData>"
        + "<TrxResFundResultsHdr><FundResultsHdr><FundResultsHdrData><FundResultsHdrData><FundBalance>10.00"
        + "</FundBalance></FundResultsHdrData></FundResultsHdrData>" + res_xml
        + "</FundResultsHdr></TrxResFundResultsHdr></TrxRes></TrxHdr></PolicyHdr></CommissionableEvent>"
    )


def write_tables(payloads, codes=(("PW", "ANX"), ("PP", "ANX"), ("SYWD", "ANX"), ("1035EP", "ANX"))):
    d = tempfile.mkdtemp(prefix="golden-")
    n = len(payloads)
    pq.write_table(pa.table({
        "file_name": [FILE] * n, "record_no": pa.array(range(1, n + 1), pa.int32()),
        "landed_at": [LANDED] * n, "payload": payloads,
    }), os.path.join(d, "commission_events.parquet"))
    pq.write_table(pa.table({"file_name": [FILE], "landed_at": [LANDED], "src_sys": ["ANX"]}),
                   os.path.join(d, "feed_files.parquet"))
    pq.write_table(pa.table({
        "fin_trans_cd": [c for c, _ in codes], "src_sys": [s for _, s in codes],
        "fin_trans_desc": [None] * len(codes), "updt_ts": [LANDED] * len(codes),
    }), os.path.join(d, "fin_trans_val.parquet"))
    pq.write_table(pa.table({
        "override_id": pa.array([1, 2], pa.int64()), "trans_seq_num": ["1001", "1001"],
        "plan_code": [None, "IA510"], "iss_age": ["31", None], "policy_eff_dt": [None, "199912092"],
        "proc_yrmo": [None, ""], "policy_iss_dt": [None, None],
        "entered_at": [dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)],
    }), os.path.join(d, "trx_overrides.parquet"))
    return d


def run(spark, name, payloads, **kw):
    return [r.asDict() for r in getattr(jobs, name)(spark, write_tables(payloads, **kw)).orderBy("record_no").collect()]


def test_reclassification_rules(spark):
    rows = run(spark, "extract_event_identity", [
        event(type_code="PP", payment_type="New Money ", qualified=" True "),
        event(type_code="PP", payment_type="New Money", qualified="False"),
        event(type_code="SYWD", request_type="RMD"),
        event(type_code="SYWD", request_type="RMD "),
        event(type_code="1035EP"),
    ])
    assert [(r["TRANS_CD"], r["QUAL_NON_QUAL_IND"]) for r in rows] == [
        ("PP - TRUE - NEW MONEY", "Y"), ("PP", "N"), ("SYWD-RDM", "Y"), ("SYWD", "Y"), ("1035EP", "Y"),
    ]
    assert rows[4]["1035_EXCHG_IND"] == "Y" and rows[0]["1035_EXCHG_IND"] == "N"


def test_statuses_and_reasons(spark):
    payloads = [
        event(),                                   # emitted
        event(type_code="pp"),                     # skipped: case-sensitive allow-list
        event(type_code="absent"),                 # rejected: no type code
        event(allocations=()),                     # rejected: no allocation
        event(plan_code="<PlanCode/>"),            # emitted: empty required text passes
        event(plan_code=""),                       # rejected: PlanCode absent
        event(covers=2),                           # rejected: repeated coverage block
        event(cum_interest="abc"),                 # rejected: unreadable number
        event(processed="2023-02-30"),             # rejected: not a calendar date
        event(cash=(None, "5.00")),                # rejected: the first cash detail lacks the amount
        event()[:-30],                             # rejected: cut short
        event().replace("Roth IRA", "Roth & IRA"),  # rejected: raw ampersand
    ]
    status = {r["record_no"]: r["status"] for r in run(spark, "event_status", payloads)}
    assert [status[i] for i in range(1, 13)] == [
        "emitted", "skipped", "rejected", "rejected", "emitted", "rejected", "rejected", "rejected",
        "rejected", "rejected", "rejected", "rejected",
    ]
    reasons = {r["record_no"]: r["reasons"] for r in run(spark, "rejected_records", payloads)}
    assert "no_type_code" in reasons[3]
    assert reasons[4] == ["no_allocation"]
    assert reasons[6] == ["missing:PlanCode"]
    assert reasons[7] == ["repeated:PolicyCovHdr"]
    assert reasons[8] == ["bad_number:CumInterest"]
    assert reasons[9] == ["bad_date:ProcessedDate"]
    assert reasons[10] == ["missing:CommissionWithheld"]
    assert reasons[11] == ["malformed"] and reasons[12] == ["malformed"]


def test_positional_pairing_and_fund_codes(spark):
    rows = run(spark, "extract_fund_lines", [
        event(allocations=(("42", "1"), ("123456789", ""), (None, None)), results=(("V", "1", "2"), ("F", "3", "4"))),
        event(allocations=(("7", "1"),), results=(("V", "1", "2"), ("F", "3", "4"))),
        event(allocations=(("7", "1"), ("8", "2")), results=(("V", "1", "2"),)),
    ])
    first = [r for r in rows if r["record_no"] == 1]
    assert [r["FUND_NUMBER"] for r in first] == ["00000042", "123456789", "00000000"]
    assert [r["FUND_TYP_CD"] for r in first] == ["V", "F", ""]
    assert first[1]["FUND_ALLOC_AMT"] == "" and first[2]["FUND_NAME"] == ""
    # One allocation against two results, or the reverse: the pairing is not made.
    assert all(r["FUND_TYP_CD"] == "" for r in rows if r["record_no"] in (2, 3))


def test_owner_state_and_sign_split(spark):
    rows = run(spark, "extract_policy_codes", [
        event(roles=((None, "CA"), ("OWNER", "TX"), ("Owner", "NY"))),
        event(roles=(("Joint Owner", "CA"), ("Owner ", "TX"))),
        event(replacement=coded("ReplacementType", None, "text only")),
    ])
    assert (rows[0]["RESDNT_ST"], rows[1]["RESDNT_ST"]) == ("TX", "")
    assert (rows[2]["REPLC_TYP_CD"], rows[2]["REPLC_TYP_CD_DESC"]) == ("", "NOT AVAILABLE")
    amounts = run(spark, "sign_split_interest", [
        event(cum_interest=v) for v in ("-12.50", "0", "NaN", "1e3", "-0.00", "12345678.9")
    ])
    assert [(r["CNCL_FREE_LOOK_INVST_LOSS"], r["INVST_PROFIT"]) for r in amounts] == [
        ("-12.5", ""), ("", "0.0"), ("", ""), ("", "1000.0"), ("", "-0.0"), ("", "12345678.9"),
    ]


def test_latest_override_wins(spark):
    rows = run(spark, "keyed_overrides", [event(), event(trx="2002")])
    assert len(rows) == 1
    r = rows[0]
    assert (r["PLAN_CODE"], r["ISS_AGE"], r["POLICY_EFF_DT"], r["PROC_YRMO"]) == ("IA510", "19", "199912092", "")


def test_single_event_document_and_dates(spark):
    rows = run(spark, "extract_event_dates", [event(processed="2023122", reversal="01/01/1900")])
    assert rows[0]["TRANS_PROCESSED_DATE"] == "20231202"
    assert (rows[0]["TRANS_RVSL_CD"], rows[0]["REVERSAL_INDICATOR"]) == ("N", "R")


@pytest.mark.parametrize("text,expected", [
    ("20230124", "20230124"), ("2023122", "20231202"), ("1/5/2023", "20230105"), ("1/5/68", "20680105"),
    ("1/5/69", "19690105"), ("2023-01-24T23:30:00-05:00", "20230124"), ("2023-01-24T23:30:00.1234567", "20230124"),
    ("1900junk", "00000000"), ("01/01/1900", "19000101"), ("2023-01-24T23:30:00.1-05:00", None),
    ("2023-01-24 23:30:00", None), ("2023-02-30", None), ("00000000", None), ("", None),
])
def test_normalize_date_cases(spark, text, expected):
    from pyspark.sql import functions as F

    from feedflat.functions.dates import normalize_date

    got = spark.createDataFrame([(text,)], "v string").select(normalize_date(F.col("v"))).first()[0]
    assert got == expected


def test_repeated_containers_and_coded_elements(spark):
    payload = event(allocations=(("105", "1.00"), ("7", "2.00")))
    two_headers = payload.replace("</FundAllocationDtl><FundAllocationDtl>",
                                  "</FundAllocationDtl></FundAllocationHdr><FundAllocationHdr><FundAllocationDtl>")
    two_groups = two_headers.replace("</FundAllocationHdr><FundAllocationHdr>",
                                     "</FundAllocationHdr></PolicyFundAllocFundAllocationHdr>"
                                     "<PolicyFundAllocFundAllocationHdr><FundAllocationHdr>")
    two_status = payload.replace(coded("Status", "A", "Active"), coded("Status", "A", "Active") + coded("Status", None, "Lapsed"))
    payloads = [payload, two_headers, two_groups, two_status]
    assert [r["n_allocations"] for r in run(spark, "xml_record_scan", payloads)] == [2, 2, 2, 2]
    lines = run(spark, "explode_fund_allocations", payloads)
    assert sorted((r["record_no"], r["fund_pos"], r["fund_code"]) for r in lines) == [
        (n, i, c) for n in (1, 2, 3, 4) for i, c in ((1, "105"), (2, "7"))]
    pairs = [r for r in run(spark, "coded_element_pairs", payloads) if r["element"] == "Status"]
    assert sorted((r["record_no"], r["occurrence"], r["code"], r["description"]) for r in pairs if r["record_no"] > 2) == [
        (3, 1, "A", "Active"), (4, 1, "A", "Active"), (4, 2, None, None)]


def test_rejects_are_kept_beside_the_published_batches(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="published-"), "batches")
    jobs.batch_output_sink(spark, write_tables([event(), event(covers=2)]), root).collect()
    rejects = spark.read.parquet(f"{root}-rejects").collect()
    assert [(r.record_no, r.batch_date, r.src_sys, r.reasons) for r in rejects] == [
        (2, "20230301", "ANX", ["repeated:PolicyCovHdr"])]
