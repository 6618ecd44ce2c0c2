"""The document reader: positions, failed documents and name selection.

The documents are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from feedflat.sources.batch_files import landed_documents_for_batch


def _event(n):
    return (
        f"<CommissionableEvent><TrxNum>{n}</TrxNum><PolicyHdr><TrxHdr><TrxHdrData><TrxHdrData>"
        f'<TrxTypeID code="PW">w</TrxTypeID></TrxHdrData></TrxHdrData></TrxHdr></PolicyHdr></CommissionableEvent>'
    )


def _write(folder, name, events):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("<CommissionExtract>\n" + "\n".join(events) + "\n</CommissionExtract>\n")


def test_batch_selects_by_name(spark):
    d = tempfile.mkdtemp(prefix="docs-")
    _write(d, "AnxCommExtract_20230301000.txt", [_event(1)])
    _write(d, "Anx-CommExtract_20230301000.txt", [_event(2)])
    _write(d, "Anx9_20230301000.txt", [_event(3)])
    _write(d, "RtlCommExtract_20230302000.txt", [_event(4)])
    rows = landed_documents_for_batch(spark, d, "20230301").select("event.TrxNum").collect()
    assert [r[0] for r in rows] == ["1"]
