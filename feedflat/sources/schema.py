"""Declared read schema of one ``CommissionableEvent`` element.

Every leaf is text, so identifiers keep their leading zeros and nothing is
inferred. A coded element (``<T code="C">text</T>``) is read as
``struct<_code, _VALUE>``. Groups that repeat, or that could repeat although
one occurrence is expected, are declared as arrays: the XML reader then wraps a
lone occurrence in a one-element array, and a repeat is visible instead of
silently keeping the last copy. Only the paths the extract uses are declared,
which is also what keeps the parse cheap (column pruning does not reach inside
an XML record).
"""

from __future__ import annotations

from pyspark.sql import types as T

ROW_TAG = "CommissionableEvent"
ROOT_TAG = "CommissionExtract"

CODE_ATTR = "_code"
TEXT = "_VALUE"

_STR = T.StringType()
CODED = T.StructType([T.StructField(CODE_ATTR, _STR), T.StructField(TEXT, _STR)])


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields.items()])


def _doubled(name: str, **fields: T.DataType) -> T.StructType:
    """Content of a data block ``<name><name>fields</name></name>``: the
    payload sits in a tag nested in a tag of the same name."""
    return _struct(**{name: _struct(**fields)})


def _data_block(name: str, **fields: T.DataType) -> T.StructType:
    """Content of an element that holds the data block ``<name><name>…``."""
    return _struct(**{name: _doubled(name, **fields)})


def _array(element: T.DataType) -> T.ArrayType:
    return T.ArrayType(element)


POLICY_DATA = _doubled(
    "PolicyHdrData",
    PolicyNumber=_STR,
    Qualified=CODED,
    QualifiedCode=CODED,
    IssueState=CODED,
    LOB=CODED,
    Status=CODED,
    PolicyEffDate=_STR,
    TimeStamp=_STR,
    ReplacementType=CODED,
)

COVERAGE = _data_block("PolicyCovHdrData", PlanCode=_STR, IssueAge=_STR, IssueDate=_STR, MatureExpiryDate=_STR)

PREMIUM = _data_block("PolicyPremValuesData", ModalPrem=_STR, PaymentMode=CODED)

PARTY_ROLE = _struct(
    Role=_data_block("RoleData", RoleType=CODED),
    Party=_struct(PartyAddress=_struct(Address=_data_block("AddressData", AddressState=CODED))),
)

CASH_DETAIL = _struct(CashDtl=_data_block("CashDtlData", CommissionWithheld=_STR))

DISBURSEMENT = _struct(
    DisbDtl=_array(_data_block("DisbDtlData", DestinationType=CODED, DisbAmt=_STR, MailCharge=_STR))
)

FUND_ALLOCATION = _data_block("FundAllocationDtlData", Fund=CODED, Amount=_STR)

FUND_ALLOCATIONS = _struct(
    PolicyFundAllocFundAllocationHdr=_array(
        _struct(FundAllocationHdr=_array(_struct(FundAllocationDtl=_array(FUND_ALLOCATION))))
    )
)

FUND_RESULT = _data_block("FundResultsDtlData", FundType=CODED, GainLoss=_STR, IndexFee=_STR)

FUND_RESULTS_HEADER = _struct(
    FundResultsHdr=_struct(
        FundResultsHdrData=_struct(FundResultsHdrData=_struct(FundBalance=_STR)),
        FundResultsDtl=_array(FUND_RESULT),
    )
)

TRX_RESULT = _struct(
    TrxResData=_struct(
        TrxResData=_struct(
            LastPolicyStatus=CODED,
            PolicyYear=_STR,
            AmtProcessed=_STR,
            NetAmtApplied=_STR,
            MVAAmount=_STR,
            OverShortPayment=_STR,
            TotalFederalWithholding=_STR,
            TotalStateWithholding=_STR,
            CumInterest=_STR,
            CumPremium=_STR,
            StatutoryInterest=_STR,
            GrossSurrValue=_STR,
            SurrenderCharge=_STR,
        )
    ),
    TrxResFundResultsHdr=_array(FUND_RESULTS_HEADER),
)

TRX_HEADER = _struct(
    TrxHdrData=_doubled("TrxHdrData", TrxTypeID=CODED, ProcessedDate=_STR, EffectiveDate=_STR, ReversalDate=_STR),
    TrxHdrPaymt=_data_block("TrxHdrPaymtData", AmountRequested=_STR),
    TrxHdrCashDtl=_array(_struct(CashDtl=_data_block("CashDtlData", PaymentType=CODED))),
    TrxHdrDisburse=_data_block("TrxHdrDisburseData", RequestType=CODED),
    TrxRes=TRX_RESULT,
)

POLICY_HEADER = _struct(
    PolicyHdrData=POLICY_DATA,
    PolicyCovHdr=_array(COVERAGE),
    PolicyPremValues=PREMIUM,
    PolicyHdrPartyRole=_array(PARTY_ROLE),
    PolicyHdrCashDtl=_array(CASH_DETAIL),
    DisbHdr=DISBURSEMENT,
    PolicyFundAlloc=FUND_ALLOCATIONS,
    TrxHdr=TRX_HEADER,
)

CORRUPT_COLUMN = "_corrupt_record"

EVENT_SCHEMA = _struct(TrxNum=_STR, PolicyHdr=POLICY_HEADER)

# The same schema with a slot for the raw text of a record that fails to parse.
EVENT_SCHEMA_WITH_CORRUPT = T.StructType(EVENT_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, _STR)])



def pruned_event_schema(paths) -> T.StructType:
    """The event schema cut down to the subtrees at ``paths``, with the slot
    for unparseable text.

    A path is a dotted list of element names from the event root, such as
    ``PolicyHdr.TrxHdr.TrxHdrData``; arrays are passed through. The reader
    still reads every record to its end, so a record that is not well-formed
    XML is flagged as with the full schema, but it only builds the fields a
    job reads. A path that names no declared element raises ``ValueError``.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        *parents, last = path.split(".")
        for name in parents:
            if node.get(name) is True:
                break
            node = node.setdefault(name, {})
        else:
            node[last] = True
    pruned = _keep(EVENT_SCHEMA, tree, "")
    return T.StructType(pruned.fields + [T.StructField(CORRUPT_COLUMN, _STR)])


def _keep(dtype: T.DataType, tree, where: str) -> T.DataType:
    if tree is True:
        return dtype
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_keep(dtype.elementType, tree, where), dtype.containsNull)
    if not isinstance(dtype, T.StructType):
        raise ValueError(f"{where} has no child elements")
    unknown = set(tree) - set(dtype.names)
    if unknown:
        raise ValueError(f"no element {sorted(unknown)} below {where or 'the event'}")
    return T.StructType(
        [T.StructField(f.name, _keep(f.dataType, tree[f.name], f"{where}.{f.name}".lstrip(".")), f.nullable)
         for f in dtype.fields if f.name in tree]
    )


def with_repeats(dtype: T.DataType, names) -> T.DataType:
    """The same schema with the coded elements called one of ``names`` as
    arrays, which hold every occurrence instead of the last one."""
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(with_repeats(dtype.elementType, names), dtype.containsNull)
    if not isinstance(dtype, T.StructType):
        return dtype
    return T.StructType(
        [T.StructField(f.name, _array(CODED) if f.name in names and f.dataType == CODED else with_repeats(f.dataType, names))
         for f in dtype.fields]
    )


def coded_elements(dtype: T.DataType) -> list[str]:
    """Names of the coded elements that a schema holds."""
    if isinstance(dtype, T.ArrayType):
        return coded_elements(dtype.elementType)
    if not isinstance(dtype, T.StructType):
        return []
    return sorted({name for f in dtype.fields for name in (
        [f.name] if f.dataType in (CODED, _array(CODED)) else coded_elements(f.dataType))})


# Reader options: keep every blank, never infer, keep failures visible.
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
    "valueTag": TEXT,
}
