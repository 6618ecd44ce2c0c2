"""Parsing only some blocks of an event: the cut-down schema keeps exactly the
named subtrees, and records are flagged well-formed or not exactly as with
the whole schema."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedflat.plans import paths as P
from feedflat.plans.status import parsed_current_records
from feedflat.sources import feed
from feedflat.sources.schema import CORRUPT_COLUMN, EVENT_SCHEMA, pruned_event_schema


def _field(dtype, path):
    for name in path.split("."):
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        dtype = dtype[name].dataType
    return dtype


def test_keeps_only_named_subtrees():
    s = pruned_event_schema(["TrxNum", "PolicyHdr.TrxHdr.TrxHdrData"])
    assert s.names == ["TrxNum", "PolicyHdr", CORRUPT_COLUMN]
    assert _field(s, "PolicyHdr").names == ["TrxHdr"]
    assert _field(s, "PolicyHdr.TrxHdr").names == ["TrxHdrData"]
    assert _field(s, "PolicyHdr.TrxHdr.TrxHdrData") == _field(EVENT_SCHEMA, "PolicyHdr.TrxHdr.TrxHdrData")


def test_shorter_path_keeps_whole_subtree_in_any_order():
    whole = _field(EVENT_SCHEMA, "PolicyHdr.TrxHdr")
    for paths in (["PolicyHdr.TrxHdr", "PolicyHdr.TrxHdr.TrxRes"], ["PolicyHdr.TrxHdr.TrxRes", "PolicyHdr.TrxHdr"]):
        assert _field(pruned_event_schema(paths), "PolicyHdr.TrxHdr") == whole


def test_arrays_pass_through():
    path = "PolicyHdr.PolicyFundAlloc.PolicyFundAllocFundAllocationHdr.FundAllocationHdr.FundAllocationDtl"
    s = pruned_event_schema([f"{path}.FundAllocationDtlData"])
    dtl = _field(s, path)
    assert isinstance(dtl, T.ArrayType)
    assert dtl.elementType.names == ["FundAllocationDtlData"]


def test_unknown_element_is_an_error():
    with pytest.raises(ValueError):
        pruned_event_schema(["PolicyHdr.NoSuchBlock"])
    with pytest.raises(ValueError):
        pruned_event_schema(["TrxNum.Deeper"])


def test_every_block_path_is_declared():
    pruned_event_schema(P.BLOCKS.values())


def test_cut_down_parse_flags_and_reads_like_whole_parse(spark, tables_dir):
    events = feed.read_table(spark, tables_dir, "commission_events")
    key = ["file_name", "record_no", "landed_at"]
    cols = [
        F.col("well_formed"),
        P.TRX_NUM.alias("trx_num"),
        P.TYPE_CODE.alias("type_code"),
        F.to_json(P.ALLOCATIONS).alias("allocations"),
        F.col(f"{P.FACT_PREFIX}ProcessedDate").alias("processed"),
    ]
    whole = parsed_current_records(events).select(*key, *cols)
    cut = parsed_current_records(events, ("TRX_NUM", "TRX", "ALLOCATIONS"), ("ProcessedDate",)).select(*key, *cols)
    assert whole.count() == cut.count()
    assert whole.exceptAll(cut).count() == 0
    assert cut.exceptAll(whole).count() == 0
