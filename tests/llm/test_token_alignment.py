"""Token alignment against a plain reading of the rules, over texts made up for the tests."""

import glob
import hashlib
import os
import tracemalloc
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from feedflat.llm import tables
from feedflat.llm import token_alignment as T
from feedflat.session import new_work_dir


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (T.VOCABULARY_FILE, T.PIECES_FILE)]


TEXTS = [None, "", " ", "a", "Hello  world's\n\n end ", "a<|endoftext|> b <s> c</s>", "Übergröße 漢字 \x00x\xa0y ٣½ 😀",
         "a▁b is lost", "  two\n\n\n spaces \t x\n y ", "\n", "a\0 b \0", "ends in\u3000 \u3000", " . .. 's 'll\n\r\n it's", "alignment of tokenizers", "alignment of tokenizers", "tokenizers align", "ab" * 9000,
         *[f"the tokens of text {n} overlap {'tokenisation ' * (n % 5)}" for n in range(40)]]


def whole_tokens(texts, aligner):
    """Both libraries' tokens of each whole text."""
    return [aligner.tokens([" " + t])[0] if t else ([], []) for t in texts]


def by_rule(texts, aligner):
    """Groups and links found by comparing every token of a text with every other."""
    rows, links = {}, {}
    for doc, (text, (a, b)) in enumerate(zip(texts, whole_tokens(texts, aligner))):
        spans = []
        for ids, known in ((a, aligner.a_bytes), (b, aligner.b_bytes)):
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(known[i]), i))
                at += len(known[i])
            spans.append(own)
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for s, e, i in own if start <= s and e <= cut) for own in spans))
            start = cut
        links[doc] = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e] if len(a) < 3000 else []
        rows[doc] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    counts = Counter(pair for own in links.values() for pair in set(own))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return {d: (*rows[d][:3], len(links[d]), sum(counts[p] == best[p[0]] for p in links[d]), sum(counts[p] for p in links[d]),
                rows[d][3]) for d in rows}


def test_alignment_matches_all_pairs_of_tokens(spark, files):
    with open(files[0], encoding="utf-8") as vocabulary, open(files[1], "rb") as model:
        aligner = T.Aligner(vocabulary.read(), model.read())
    texts = [t for t in TEXTS if t != "ab" * 9000] + ["ab" * 400]
    docs = spark.createDataFrame([(n, t, n, "x") for n, t in enumerate(texts)], "doc_id long, text string, block long, pairs string")
    found = {r.doc_id: tuple(r)[1:] for r in T.aligned_tokens(docs.repartition(3), *files).collect()}
    assert found == by_rule(texts, aligner)
    assert found[texts.index("a▁b is lost")] == (0,) * 6 + ("",)
    assert found[4][0] > 0 and found[5][0] > 0


def test_long_texts_missing_ids_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(None, "ab" * 300_000), (None, "a b"), (None, "a b")], "doc_id long, text string")
    found = T.aligned_tokens(docs, *files).collect()
    assert len(found) == 3 and all(r.n_a and r.n_links >= max(r.n_a, r.n_b) for r in found)
    assert T.aligned_tokens(docs.limit(0), *files).isEmpty()
    assert [tuple(r)[1:] for r in T.aligned_tokens(docs.selectExpr("doc_id", "'' as text"), *files).collect()] == [(0,) * 6 + ("",)] * 3


def test_few_blocks_are_written_and_read_at_once(spark, files, monkeypatch):
    """A block is a large row, so tasks that have many must not hold them all."""
    monkeypatch.setattr(T, "BLOCKS_AT_ONCE", 2)
    monkeypatch.setattr(tables, "new_work_dir", lambda *_: folder)
    folder = new_work_dir(spark, "test-blocks")
    docs = spark.createDataFrame([(n, f"made-up text {n} " + "a" * T.STEP_CHARS) for n in range(40)], "doc_id long, text string")
    assert T.aligned_tokens(docs.coalesce(1), *files).count() == 40
    groups = [f.metadata.row_group(n).num_rows for f in map(pq.ParquetFile, glob.glob(f"{folder.removeprefix('file:')}/*.parquet"))
              for n in range(f.metadata.num_row_groups)]
    assert sum(groups) > 2 and max(groups) <= 2


def test_memory_stays_small_whatever_the_number_of_words(files):
    """Words that never recur, made up for the test, must not pile up in a worker."""
    with open(files[0], encoding="utf-8") as vocabulary, open(files[1], "rb") as model:
        aligner = T.Aligner(vocabulary.read(), model.read())
    tracemalloc.start()
    for step in range(20):
        aligner.align([" ".join(f"{n:x}" for n in range(10**9 + step * 20_000, 10**9 + (step + 1) * 20_000))])
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 100e6
