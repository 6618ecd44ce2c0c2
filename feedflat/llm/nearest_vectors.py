"""Exact top-k search by integer inner product over a bit-sliced index.

Vectors are quantised to integers and stored bit by bit: one bitmap over all
vectors of a block for each binary digit of each component. The score of a
query is a weighted sum of components, so its own binary digits come from
adding bitmaps. Read from the most significant digit down, they give the k-th
best score without scoring any vector alone. The lowest digits are left out of
the sum; vectors that they could lift over the boundary are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflat.llm.tables import read_table, stored

STEPS_PER_UNIT = 64
BEST = 20
QUERY_EVERY = 20
#: Vectors in a block of the index, and queries put to it at a time.
BLOCK_VECTORS = 1 << 15
BLOCK_QUERIES = 1 << 12
#: Binary digits of each component that only the exact scores use.
LOW_DIGITS = 1
#: Wider components are scored exactly from the start.
_WIDEST = 40


class SlicedIndex:
    """Bitmaps of one block's vectors: ``values`` has a row for each of ``ids``."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.values = ids, values
        low = values.min(axis=0)
        above = values - low
        self.widths = [int(x).bit_length() for x in above.max(axis=0)]
        self.all = self._bitmap(np.ones(len(ids), dtype=bool))
        self.slices = [[self._bitmap((above[:, d] >> b) & 1) for b in range(LOW_DIGITS, w)]
                       for d, w in enumerate(self.widths)] if max(self.widths, default=0) <= _WIDEST else None

    @staticmethod
    def _bitmap(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(bool), bitorder="little")
        return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)

    def _sum(self, query: list[int]) -> list[np.ndarray]:
        """The digits, lowest first, of each vector's score without its low digits.

        A negative weight counts a component's distance from its upper end,
        so that nothing is ever subtracted.
        """
        waiting: list[list[np.ndarray]] = []
        for weight, slices in zip(query, self.slices):
            for b in range(abs(weight).bit_length()):
                if abs(weight) >> b & 1:
                    waiting += [[] for _ in range(b + len(slices) - len(waiting))]
                    for j, bits in enumerate(slices):
                        waiting[b + j].append(bits if weight > 0 else bits ^ self.all)
        digits, place = [], 0
        while place < len(waiting):
            bits = np.array(waiting[place]) if waiting[place] else np.zeros((1, len(self.all)), np.uint64)
            while len(bits) > 1:
                # Full adders: three bitmaps of one place become one there and one in the next.
                a, b, c = (bits[k:len(bits) - len(bits) % 3:3] for k in range(3)) if len(bits) > 2 else (bits[:1], bits[1:], np.uint64(0))
                rest = bits[len(bits) - len(bits) % 3:] if len(bits) > 2 else bits[:0]
                either = a ^ b
                if place + 1 == len(waiting):
                    waiting.append([])
                waiting[place + 1].extend((a & b) | (either & c))
                bits = np.concatenate((either ^ c, rest))
            digits.append(bits[0])
            place += 1
        return digits

    def _candidates(self, query: list[int], k: int) -> np.ndarray:
        """Places of all vectors that can be among the k best."""
        if self.slices is None or len(self.ids) <= k:
            return np.arange(len(self.ids))
        digits = self._sum(query)
        sure, equal, kth = np.zeros_like(self.all), self.all, 0
        for digit in reversed(digits):
            higher = sure | (equal & digit)
            if int(np.bitwise_count(higher).sum()) >= k:
                equal, kth = equal & digit, 2 * kth + 1
            else:
                sure, equal, kth = higher, equal & ~digit, 2 * kth
        # What the low digits can add, in steps of the lowest digit summed.
        lift = sum(map(abs, query)) * ((1 << LOW_DIGITS) - 1)
        least = max(0, kth - -(-lift >> LOW_DIGITS) - 1)
        sure, equal = np.zeros_like(self.all), self.all
        for place in range(len(digits) - 1, -1, -1):
            if least >> place & 1:
                equal = equal & digits[place]
            else:
                sure, equal = sure | (equal & digits[place]), equal & ~digits[place]
        return np.flatnonzero(np.unpackbits((sure | equal).view(np.uint8), count=len(self.ids), bitorder="little"))

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, ties to the smaller id."""
        rows = self._candidates(query.tolist(), k)
        scores = self.values[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][order], scores[order]


def _search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k best of one block for each query of one batch, the query itself left out."""
    found: tuple[list, list, list] = ([], [], [])
    if vectors.num_rows and queries.num_rows:
        matrix = lambda t: t.column("steps").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        index = SlicedIndex(vectors.column("id").to_numpy(), matrix(vectors))
        for own, query in zip(queries.column("id").to_numpy(), matrix(queries)):
            ids, scores = index.best(query, k + 1)
            others = np.flatnonzero(ids != own)[:k]
            for column, values in zip(found, (np.full(len(others), own), ids[others], scores[others])):
                column.append(values)
    return pa.table({name: np.concatenate(column) if column else np.zeros(0, np.int64)
                     for name, column in zip(("query_id", "vec_id", "score"), found)})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = BEST, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the highest integer inner product for each query.

    Components x count as floor(64 x). Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id. A vector isn't
    compared with itself. Vectors that are null, empty or hold null or
    non-finite components take no part, nor do rows without an id; only
    vectors of equal length are compared. Rows that repeat an id count once
    each. Every query meets every vector, in blocks of both.
    """
    def quantised(rows: DataFrame) -> DataFrame:
        finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0)).where(finite)
                .select(F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("length"),
                        F.transform(vector_col, lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT).cast("long")).alias("steps")))

    vectors, queries = stored(quantised(vectors), "vector-steps"), stored(quantised(queries), "query-steps")
    blocks = -(-vectors.count() // BLOCK_VECTORS) or 1
    batches = -(-queries.count() // BLOCK_QUERIES) or 1
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    keys = ["length", "block", "batch"]
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = vectors.withColumn("block", place(blocks)).withColumn("batch", every(batches))
    right = queries.withColumn("batch", place(batches)).withColumn("block", every(blocks))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda a, b: _search(a, b, k), "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
