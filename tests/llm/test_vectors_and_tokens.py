"""Vector search and tokens against brute force and the tokenizers library, over rows made up for the tests."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedflat.llm import nearest_vectors as search
from feedflat.llm.byte_pairs import BytePairs, encoded, encoded_batches, vocabulary_path
from feedflat.llm.tables import release_memory


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_VECTORS", 150)
    values = np.random.default_rng(1).normal(0, 0.2, (400, 12)).astype(np.float32)
    values[50:120] = values[7]
    rows = [(i, v.tolist(), i) for i, v in enumerate(values)]
    odd = [(900, None, 0), (901, [], 0), (902, [float("nan")] * 12, 0), (903, [None] + [0.1] * 11, 0), (904, [float("inf")] * 12, 0), (None, [0.1] * 12, 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    found = search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=9).orderBy("query_id", "rank").collect()
    steps = np.floor(values.astype(np.float64) * 64).astype(np.int64)
    expected = []
    for q in range(0, 400, 20):
        scores = steps @ steps[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:9]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert [tuple(r) for r in found] == expected
    assert search.nearest_vectors(vectors.limit(0), vectors.limit(0)).isEmpty()


TEXTS = [None, "", "Hello  world's\n\n end ", "a<|endoftext|> b<|endo", "Übergröße 漢字 　x\xa0y\x1cz ٣½", "ab" * 3000, "tab\t\0 nul", " \n \n x  "]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary_path()


def test_tokens_match_the_library_and_decode_to_the_text(spark, vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids int")
    found = encoded(docs, vocabulary).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded_text == (r.text or "")
    assert encoded(docs.limit(0), vocabulary).isEmpty()


def test_trees_side_by_side_merge_like_one_tree(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        coder = BytePairs(file.read())
    pieces = [" the", " thanenin", "x", "aaaaaaaaaaaaa", " Übergröße", "....!!"]
    for piece in pieces:
        both = coder.encode_short_pieces([piece.encode(), b"zz"])
        assert np.frombuffer(both[0], np.int32).tolist() == coder.encode_piece(piece)


@pytest.mark.skipif(not os.path.exists("/proc/self/statm"), reason="the system doesn't tell a process's memory")
def test_freed_memory_goes_back_to_the_system():
    def held() -> int:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    release_memory()
    before = held()
    blocks = [np.ones(8000) for _ in range(2000)]
    last = blocks[-1]
    del blocks
    release_memory()
    assert last[0] == 1 and held() - before < 32e6


def test_words_are_forgotten_when_a_task_ends(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        coder = BytePairs(file.read())
    at_first = set(coder.seen)
    rows = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["some words", None]})
    batches = encoded_batches(iter([rows, rows]), coder, "text", ["doc_id"])
    assert next(batches).column("decoded_text").to_pylist() == ["some words", ""]
    assert set(coder.seen) > at_first
    assert next(batches).column("doc_id").to_pylist() == [1, 2]
    assert next(batches, None) is None
    assert set(coder.seen) == at_first and coder.seen_chars == 0
