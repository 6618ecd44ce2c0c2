"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, of which only the whole has a label. Every
passage is encoded; gated attention, learned with the rest from the documents'
labels, weighs the passages; and the weighted sum of their codes is scored. A
few bad passages can thus decide about a long document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from feedflat.llm.shingles import word_hashes
from feedflat.llm.tables import read_table, release_memory

#: Words in a passage; every word of a text belongs to one.
PASSAGE_WORDS = 64
#: The model is fitted on at most this many labelled documents, drawn evenly.
TRAINING_DOCUMENTS = 4000
THRESHOLD = 0.3
CODE, GATE, ROUNDS, RATE = 16, 8, 300, 0.02
_BATCH_CHARS = 2 << 20

#: Kinds of bytes that a passage is described by; a byte of none of them is "other".
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\v\f\r", b".", b",;:",
          b"!?", b"'\"", b"()[]{}<>", b"|", b"#$%&*@^~+=_/\\", b"-", bytes(range(128, 256))]
_KIND = np.full(256, len(_KINDS))
for _k, _chars in enumerate(_KINDS):
    _KIND[list(_chars)] = _k
#: Sequences of three letters or signs are counted in this many buckets.
SEQUENCES = 128
FEATURES = len(_KINDS) + 1 + 5 + SEQUENCES
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def passage_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and how many passages each text has.

    Shares of the sequences of three characters, which tell the words of a
    language from a jumble, and of the kinds of characters; shares of words that repeat the one
    before, or an earlier one of the passage; how long words are; how many
    there are. A text without words has one passage of zeros.
    """
    raw = [(t or "").encode() + b" " for t in texts]
    data = b"".join(raw)
    starts, hashes = word_hashes(data)
    begins = np.cumsum([0, *map(len, raw)])
    doc = np.searchsorted(begins[1:], starts, side="right")
    words = np.bincount(doc, minlength=len(raw))
    passages = np.maximum(-(-words // PASSAGE_WORDS), 1)
    first = np.cumsum(passages) - passages
    place = np.arange(len(doc)) - (np.cumsum(words) - words)[doc]
    passage = first[doc] + place // PASSAGE_WORDS
    total = int(passages.sum())

    # A passage's characters reach from its first word, or the text's start, to the next passage.
    edges = np.zeros(total + 1, dtype=np.int64)
    edges[first], edges[-1] = begins[:-1], len(data)
    opens = np.flatnonzero((place % PASSAGE_WORDS == 0) & (place > 0))
    edges[passage[opens]] = starts[opens]
    length = np.diff(edges)
    kinds = np.bincount(np.repeat(np.arange(total) * (len(_KINDS) + 1), length) + _KIND[np.frombuffer(data, np.uint8)],
                        minlength=total * (len(_KINDS) + 1)).reshape(total, -1)
    code = _LOWER[np.frombuffer(data, np.uint8)]
    code = np.concatenate((code, np.zeros(2, np.uint32)))
    code = ((code[:-2] << np.uint32(16)) + (code[1:-1] << np.uint32(8)) + code[2:]) * np.uint32(0x9E3779B1) >> np.uint32(25)
    sequences = np.bincount(np.repeat(np.arange(total) * SEQUENCES, length) + code, minlength=total * SEQUENCES).reshape(total, -1)
    count = np.bincount(passage, minlength=total)
    at_least = np.maximum(count, 1)
    again = np.zeros(len(doc), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    order = np.lexsort((hashes, passage))
    earlier = np.zeros(len(doc), dtype=bool)
    earlier[1:] = (hashes[order][1:] == hashes[order][:-1]) & (passage[order][1:] == passage[order][:-1])
    return np.column_stack((
        kinds / np.maximum(length, 1)[:, None],
        np.bincount(passage, again, total) / at_least, np.bincount(passage[order], earlier, total) / at_least,
        np.log1p(length / at_least), np.log1p(count), count == 0,
        sequences / np.maximum(length, 1)[:, None])).astype(np.float32), passages


class AttentionModel:
    """Encoder, gated attention and scorer, as plain matrices."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 5) -> None:
        draw = np.random.default_rng(seed).normal
        self.mean, self.spread = mean, spread
        self.weights = [draw(0, 0.3, s) for s in ((len(mean), CODE), (CODE,), (CODE, GATE), (CODE, GATE), (GATE,), (CODE,))] + [np.zeros(1)]

    def _forward(self, x: np.ndarray, size: np.ndarray) -> tuple:
        encode, offset, value, gate, weigh, score, bias = self.weights
        start = np.cumsum(size) - size
        code = np.tanh(x @ encode + offset)
        left, right = np.tanh(code @ value), 1 / (1 + np.exp(-(code @ gate)))
        power = (left * right) @ weigh
        power = np.exp(power - np.repeat(np.maximum.reduceat(power, start), size))
        share = power / np.repeat(np.add.reduceat(power, start), size)
        bag = np.add.reduceat(code * share[:, None], start)
        return code, left, right, share, bag, 1 / (1 + np.exp(-np.clip(bag @ score + bias, -30, 30)))

    def scores(self, features: np.ndarray, size: np.ndarray) -> np.ndarray:
        return self._forward((features - self.mean) / self.spread, size)[-1]

    def _gradients(self, x: np.ndarray, size: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        encode, offset, value, gate, weigh, score, bias = self.weights
        code, left, right, share, bag, out = self._forward(x, size)
        error = (out - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * score, size, axis=0)
        gain = (code * to_bag).sum(axis=1)
        start = np.cumsum(size) - size
        to_power = share * (gain - np.repeat(np.add.reduceat(share * gain, start), size))
        to_left = to_power[:, None] * weigh * right * (1 - left ** 2)
        to_right = to_power[:, None] * weigh * left * right * (1 - right)
        to_code = (share[:, None] * to_bag + to_left @ value.T + to_right @ gate.T) * (1 - code ** 2)
        return [x.T @ to_code, to_code.sum(axis=0), code.T @ to_left, code.T @ to_right,
                (left * right).T @ to_power, bag.T @ error, error.sum(keepdims=True)]

    @classmethod
    def fit(cls, features: np.ndarray, size: np.ndarray, labels: np.ndarray) -> AttentionModel:
        """Adam on all documents at once, with a little decay of the weights."""
        model = cls(features.mean(axis=0), features.std(axis=0) + 1e-3)
        x = (features - model.mean) / model.spread
        means, squares = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
        for step in range(1, ROUNDS + 1):
            for k, g in enumerate(model._gradients(x, size, labels)):
                g = g + 1e-4 * model.weights[k]
                means[k] = 0.9 * means[k] + 0.1 * g
                squares[k] = 0.99 * squares[k] + 0.01 * g ** 2
                model.weights[k] = model.weights[k] - RATE * (means[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-8)
        return model


def text_batches(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in lists of bounded length."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text or "")
        if held >= _BATCH_CHARS:
            yield part
            part, held = [], 0
    if part:
        yield part


@F.pandas_udf(BinaryType())
def _features_udf(texts: pd.Series) -> pd.Series:
    found = []
    for part in text_batches(texts):
        features, size = passage_features(part)
        found += [f.tobytes() for f in np.split(features, np.cumsum(size)[:-1])]
    release_memory()
    return pd.Series(found, dtype=object)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", training_documents: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Learn from the labelled documents; without any, every score is one half."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("_label"))
    drawn = known.orderBy(F.xxhash64(F.col(id_col)), F.col(id_col)).limit(training_documents)
    rows = docs.select(id_col, text_col).join(F.broadcast(drawn), id_col).select(_features_udf(text_col).alias("f"), "_label").collect()
    if not rows:
        model = AttentionModel(np.zeros(FEATURES), np.ones(FEATURES))
        model.weights[-2][:] = 0
        return model
    bags = [np.frombuffer(r["f"], np.float32).reshape(-1, FEATURES) for r in rows]
    return AttentionModel.fit(np.concatenate(bags).astype(np.float64), np.array([len(b) for b in bags]),
                              np.array([r["_label"] for r in rows], dtype=np.float64))


def quality_score(model: AttentionModel, text: Column) -> Column:
    """The chance that a text is good, from 0 to 1; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [model.scores(*passage_features(part)) for part in text_batches(texts)]
        release_memory()
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return score(text)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning; rows without an id are."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(True))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    return fit_quality(docs, labels.where(~held_out("doc_id", 5, 0)))


def only_good(docs: DataFrame, model: AttentionModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns."""
    return docs.where(quality_score(model, F.col(text_col)) >= threshold)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of those that have one."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), quality_score(model, F.col("text")).alias("score")
                       ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
