"""Language identification by hierarchical discrimination.

The family of a text's language is decided first, and then the language within
the family. Both steps are one-versus-one votes of linear support vector
machines over the text's letter sequences; those within a family learn only
what tells its languages apart.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from feedflat.llm.quality import held_out, text_batches
from feedflat.llm.tables import read_table

#: Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
UNDETERMINED = "und"
#: The machines are fitted on at most this many documents of each language, drawn evenly.
TRAINING_DOCUMENTS = 1000
BUCKETS = 1 << 12
ROUNDS, DECAY = 300, 1e-3

_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def letter_features(texts: list[str | None]) -> np.ndarray:
    """For each text, how often its sequences of two and three bytes occur
    among letters, hashed into buckets; rows have length one."""
    raw = [b" " + (t or "").lower().encode() + b"  " for t in texts]
    data = _LETTERS[np.frombuffer(b"".join(raw), dtype=np.uint8)].astype(np.uint32)
    row = np.repeat(np.arange(len(raw)), [len(r) for r in raw])[:-2]
    pair = data[:-2] << 8 | data[1:-1]
    counts = np.zeros(len(raw) * BUCKETS)
    for gram, real in ((pair, pair != 0x2020), (pair << 8 | data[2:], (pair != 0x2020) & (data[1:-1] != 32))):
        bucket = (gram * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount((row * BUCKETS + bucket)[real], minlength=len(counts))
    found = np.sqrt(counts.reshape(len(raw), BUCKETS)).astype(np.float32)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


class Votes:
    """One linear support vector machine for each pair of classes."""

    def __init__(self, features: np.ndarray, labels: np.ndarray) -> None:
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.planes = np.zeros((len(self.pairs), BUCKETS + 1), dtype=np.float32)
        for k, (a, b) in enumerate(self.pairs):
            own = np.isin(labels, [self.classes[a], self.classes[b]])
            self.planes[k] = self._plane(features[own], np.where(labels[own] == self.classes[a], 1.0, -1.0))

    @staticmethod
    def _plane(x: np.ndarray, side: np.ndarray) -> np.ndarray:
        """Subgradient descent on the hinge loss, both classes weighing the same."""
        x = np.column_stack((x, np.ones(len(x))))
        weight = np.where(side > 0, 0.5 / (side > 0).sum(), 0.5 / (side < 0).sum())
        plane, mean = np.zeros(x.shape[1]), np.zeros(x.shape[1])
        for step in range(1, ROUNDS + 1):
            inside = side * (x @ plane) < 1
            slope = DECAY * plane - (weight * side * inside) @ x
            plane -= slope / (DECAY * (step + 10))
            plane *= min(1.0, 1 / (np.sqrt(DECAY) * np.linalg.norm(plane) + 1e-12))
            mean += plane * (step > ROUNDS // 2)
        return mean / (ROUNDS - ROUNDS // 2)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most votes for each row, margins deciding between
        equals, and how sure its own machines are, from 0 to 1."""
        votes = np.zeros((len(features), len(self.classes)))
        sure = np.ones_like(votes)
        margins = features @ self.planes[:, :-1].T + self.planes[:, -1]
        for (a, b), margin in zip(self.pairs, margins.T):
            chance = 1 / (1 + np.exp(-np.clip(3.0 * margin, -30, 30)))
            votes[:, a] += (margin > 0) + 0.01 * chance
            votes[:, b] += (margin <= 0) + 0.01 * (1 - chance)
            sure[:, a] = np.minimum(sure[:, a], chance)
            sure[:, b] = np.minimum(sure[:, b], 1 - chance)
        best = votes.argmax(axis=1)
        return np.array(self.classes, dtype=object)[best], sure[np.arange(len(best)), best]


class LanguageModel:
    """Votes between families, and between the languages of each."""

    def __init__(self, features: np.ndarray, languages: np.ndarray) -> None:
        known = {code: family for family, codes in FAMILIES.items() for code in codes}
        families = np.array([known.get(x, x) for x in languages.tolist()], dtype=object)
        self.families = Votes(features, families)
        self.within = {f: Votes(features[families == f], languages[families == f]) for f in self.families.classes}

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        languages, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        if self.within:
            features = letter_features(texts)
            families, sure = self.families.predict(features)
            for family, votes in self.within.items():
                if len(own := np.flatnonzero(families == family)):
                    languages[own], scores[own] = votes.predict(features[own])
            scores *= sure
        return languages, scores


@F.pandas_udf(BinaryType())
def _features_udf(texts: pd.Series) -> pd.Series:
    return pd.Series([row.tobytes() for part in text_batches(texts) for start in range(0, len(part), 256)
                      for row in letter_features(part[start:start + 256])], dtype=object)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from the documents whose language is given; without any, every text is undetermined."""
    known = docs.where(F.col(lang_col).isNotNull() & _has_letter(F.col(text_col)))
    sizes = known.groupBy(lang_col).count()
    # An even draw: each document's chance is what its language needs, with a quarter to spare.
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)
    counts = {r[0]: r[1] for r in sizes.collect()}
    if not counts:
        return LanguageModel(np.zeros((0, BUCKETS)), np.array([], dtype=object))
    chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, training_documents / n)])
    rows = known.where(draw < chance[F.col(lang_col)]).select(_features_udf(text_col).alias("f"), F.col(lang_col).alias("l")).collect()
    return LanguageModel(np.array([np.frombuffer(r["f"], np.float32) for r in rows]), np.array([r["l"] for r in rows], dtype=object))


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows and columns with ``lang_pred`` and ``score`` (0 to 1) added.

    Texts that are null or have no letter are undetermined, with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.predict(part[start:start + 256]) for part in text_batches(texts) for start in range(0, len(part), 256)]
        return pd.DataFrame({"lang": np.concatenate([f[0] for f in found]), "score": np.concatenate([f[1] for f in found])})

    letters = _has_letter(F.col(text_col))
    found = docs.withColumn("_found", predict(F.col(text_col)))
    return found.withColumns({
        "lang_pred": F.when(letters, F.col("_found.lang")).otherwise(UNDETERMINED),
        "score": F.when(letters, F.col("_found.score")).otherwise(0.0)}).drop("_found")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    out = held_out("doc_id", 4, 2)
    return with_language(docs.select("doc_id", out.alias("held_out"), "text"), fit_languages(docs.where(~out))).drop("text")
