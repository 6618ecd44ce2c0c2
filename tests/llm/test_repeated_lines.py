"""Repeated lines against plain Python, over small documents made up for the tests."""

import hashlib
import os
import re
from collections import defaultdict

import pytest

from feedflat.llm.repeated_lines import document_lines, with_kept_lines, without_repeated_lines
from tests.conftest import load_rows

LONG = "This line is long enough to count as a repeated one"
EXACT = "é" * 40
SCHEMA = "doc_id long, text string, words string, `own.text` int"


def kept_by_rule(texts: dict[int, str | None]) -> dict[int, tuple[int, list[str]]]:
    """Number of lines and the ones that stay, document by document."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    holders = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            holders[key(line)].add(i)
    gone = lambda i, k: len(k) >= 40 and len(holders[k]) >= 5 and i != max(holders[k])
    return {i: (len(own), [line for line in own if not gone(i, key(line))]) for i, own in lines.items()}


def test_repeated_lines_stay_in_the_last_document(spark):
    texts = [None, "", "\n\n", f"a\n{LONG}\nb", f"{LONG.upper()} \t\n{LONG}", f"\v{LONG}\n", LONG, f"{LONG}\r\nend\n{LONG}",
             *[f"{EXACT}\n{'é' * 39}"] * 6, *[f"only four documents hold this line, so it stays\n{n}" for n in range(4)],
             "\n".join(f"{n} {LONG}" if n % 3 else LONG for n in range(300))]
    docs = spark.createDataFrame([(n, t, "w", n) for n, t in enumerate(texts)], SCHEMA).repartition(3)
    expected = kept_by_rule(dict(enumerate(texts)))
    found = {r.row.doc_id: r for r in with_kept_lines(docs).collect()}
    assert len(found) == len(texts)
    for i, (n, kept) in expected.items():
        assert (found[i].n_lines, found[i].n_dropped, found[i].kept_text) == (n, n - len(kept), "\n".join(kept))
    clean = without_repeated_lines(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {i: "\n".join(kept) for i, (_, kept) in expected.items()}


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, LONG, "", 0)] * 2 + [(n, LONG, "", 0) for n in (3, 3, 4, 5, 6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    # Five different documents hold the line; of their ids 6 is the largest.
    assert sorted((r.row.doc_id or 0, r.kept_text) for r in with_kept_lines(docs).collect()) == [
        (0, ""), (0, ""), (3, ""), (3, ""), (4, ""), (5, ""), (6, LONG)]
    no_ids = spark.createDataFrame([(None, f"{LONG}\n{n}", "", 0) for n in range(6)], SCHEMA)
    assert [r.n_dropped for r in with_kept_lines(no_ids).collect()] == [0] * 6
    assert with_kept_lines(docs.limit(0)).isEmpty()


def test_digests_of_all_documents(spark, tables_dir):
    if not os.path.exists(os.path.join(tables_dir, "documents.parquet")):
        pytest.skip("no documents")
    expected = kept_by_rule({r["doc_id"]: r["text"] for r in load_rows(tables_dir, "documents")})
    found = document_lines(spark, tables_dir).collect()
    assert len(found) == len(expected) and any(r.n_dropped for r in found)
    for r in found:
        n, kept = expected[r.doc_id]
        assert (r.n_lines, r.n_dropped) == (n, n - len(kept))
        assert r.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
