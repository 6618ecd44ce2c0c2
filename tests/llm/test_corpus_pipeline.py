"""The corpus pipeline over a small corpus made up for the test."""

import os
import random

import pytest

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(8)
    words = [f"{a}{b}" for a in "bdfglmnprst" for b in ("and", "ore", "ing", "ill", "ate", "un")]
    good = [" ".join(draw.choices(words, k=60)).capitalize() + "." for _ in range(120)]
    near = [f"{good[0]} {word}" for word in words[:20]]
    # Rows of signs and digits stand for junk.
    junk = ["".join(draw.choices("#$%0123456789 ~^", k=300)) for _ in range(60)]
    texts = good + [good[1]] * 15 + near + junk + [None, ""]
    rows = [(n, t, "en", ["a", "b", None][n % 3], n) for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(text in good or text in near)) for n, text in enumerate(texts) if text]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {texts[r.doc_id] for r in found}
    assert kept and kept <= set(good) | set(near) and all(r.round_trip and r.n_tokens for r in found)
    # Of equal and of similar texts one document stays, however often the mix takes it.
    assert len({r.doc_id for r in found}) == len(kept) and len(kept & {good[0], *near}) <= 1
