"""Which payloads count as well-formed records; all are made up for the test."""

from feedflat.sources.feed import parsed_struct, unpack_parsed

EVENT = "<CommissionableEvent><TrxNum>7</TrxNum></CommissionableEvent>"
PAYLOADS = [
    (EVENT, True),
    (EVENT + " " * 100, True),
    (EVENT + "\n<!-- after, </CommissionableEvent> -->", True),
    ("<!-- before -->\n" + EVENT, True),
    ('<?xml version="1.0"?>\n' + EVENT, True),
    (EVENT.replace("7", "<!-- <b> -->7"), True),
    ("<CommissionableEvent/>", True),
    ("<!DOCTYPE CommissionableEvent>\n" + EVENT, True),
    ('<?note a>b?><!DOCTYPE CommissionableEvent [<!ELEMENT TrxNum ANY>]>' + EVENT + "<?x </CommissionableEvent> ?>", True),
    (EVENT + EVENT, False),
    (EVENT + "<Other/>", False),
    (EVENT + "text", False),
    (EVENT + "text</CommissionableEvent>", False),
    (EVENT[:-5], False),
    (EVENT.replace("7", "a & b"), False),
    ("<Other>" + EVENT + "</Other>", False),
    ("", False),
]


def test_one_root_element_and_nothing_else(spark):
    rows = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(PAYLOADS)], "n int, payload string")
    parsed = unpack_parsed(rows.withColumn("p", parsed_struct(rows["payload"])), "p").collect()
    assert {r.n: r.well_formed for r in parsed} == {n: ok for n, (_, ok) in enumerate(PAYLOADS)}
    assert {r.event["TrxNum"] for r in parsed if r.well_formed} == {"7", None}


def test_blank_texts_are_kept(spark):
    coded = [" ", "\t \n", "&#32;&#9;", "<![CDATA[  ]]>", " a ", "", "&amp; "]
    data = "".join(f'<PolicyHdrPartyRole><Role><RoleData><RoleData><RoleType code="a>b">{t}</RoleType></RoleData></RoleData></Role>'
                   "</PolicyHdrPartyRole>" for t in coded)
    text = f"<CommissionableEvent> <TrxNum>  </TrxNum> <PolicyHdr> {data} </PolicyHdr> </CommissionableEvent>"
    rows = spark.createDataFrame([(text,)], "payload string")
    event = unpack_parsed(rows.withColumn("p", parsed_struct(rows["payload"])), "p").first().event
    assert event.TrxNum == "  "
    roles = [r.Role.RoleData.RoleData.RoleType for r in event.PolicyHdr.PolicyHdrPartyRole]
    assert [r["_VALUE"] or "" for r in roles] == [" ", "\t \n", " \t", "  ", " a ", "", "& "]
    assert {r["_code"] for r in roles} == {"a>b"}


def test_the_end_of_a_record_is_found_by_pattern(spark):
    """Searching a text for another one character by character takes longer than parsing it."""
    rows = spark.createDataFrame([(EVENT,)], "payload string")
    plan = rows.select(parsed_struct(rows["payload"]))._jdf.queryExecution().optimizedPlan().toString()
    assert "instr(" not in plan and "substring(" not in plan
