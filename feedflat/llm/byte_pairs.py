"""Byte-pair encoding and decoding with a vocabulary in the tokenizers format.

A word's adjacent pairs stand in a segment tree, each with the rank of its
merge. The root names the leftmost pair of the lowest rank; merging it changes
at most three leaves, and the tree is brought up to date along their paths.
This goes on until no pair can be merged. A word of n symbols takes
n log n steps, however long it is.

Documents are encoded whole, batch by batch, where they lie. Words recur, so
a task remembers what it has encoded lately, and forgets it at its end, because
workers live on; the trees of new short words are worked on side by side, one
merge of each at a time.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from feedflat.llm.tables import read_table, release_memory

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Characters of words that a task remembers before it starts anew; a million take about 30 MB.
REMEMBERED = 1 << 21
#: Pieces of up to this many bytes are merged side by side.
SHORT = 64

# Unicode white space; Python's own \s also holds four control characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level vocabularies split a text into pieces that are encoded alone.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+|[" + _SPACE + r"]+(?![^" + _SPACE
          + r"])|[" + _SPACE + r"]+")
_NO_MERGE = 1 << 62


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    its own where it prints, and else the next one from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder for one vocabulary, given as the text of its file."""

    def __init__(self, vocabulary: str) -> None:
        parts = json.loads(vocabulary)
        model, split = parts["model"], parts.get("pre_tokenizer") or {}
        if model.get("type", "BPE") != "BPE" or split.get("type") != "ByteLevel" or parts.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normaliser are supported")
        ids, to_byte = model["vocab"], byte_symbols()
        self.token_bytes = {i: bytes(map(to_byte.__getitem__, t)) for t, i in ids.items()}
        self.byte_ids = [ids[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                     if self.special else r"(?!)()")
        self.pieces = regex.compile(PIECES)
        self.forget()
        pairs = np.array([a << 32 | b for a, b in self.merges], dtype=np.int64)
        self.pair_order = np.argsort(pairs)
        self.pairs = np.append(pairs[self.pair_order], _NO_MERGE)
        self.merged = np.array([i for _, i in self.merges.values()], dtype=np.int64)

    def forget(self) -> None:
        """Give up the memory of the words encoded so far."""
        self.seen: dict[str, bytes] = {t: np.array([i], dtype=np.int32).tobytes() for t, i in self.special.items()} | {"": b""}
        self.seen_chars = 0

    def encode_piece(self, piece: str) -> list[int]:
        """Merge one piece's bytes, always the leftmost pair of the lowest rank."""
        symbols = list(map(self.byte_ids.__getitem__, piece.encode()))
        n = len(symbols)
        if n < 2:
            return symbols
        merges, shift = self.merges, n.bit_length()
        size = 1 << (n - 2).bit_length()
        # A leaf holds its pair's rank and, in the low bits, its place.
        tree = [_NO_MERGE] * (2 * size)
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            if pair in merges:
                tree[size + i] = merges[pair][0] << shift | i
        for k in range(size - 1, 0, -1):
            a, b = tree[2 * k], tree[2 * k + 1]
            tree[k] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] != _NO_MERGE:
            i = tree[1] & ((1 << shift) - 1)
            j = after[i]
            symbols[i] = merges[symbols[i], symbols[j]][1]
            symbols[j] = -1
            k = after[i] = after[j]
            changed = [(i, merges.get((symbols[i], symbols[k])) if k < n else None)]
            if j < n - 1:
                changed.append((j, None))
            if k < n:
                before[k] = i
            if (h := before[i]) >= 0:
                changed.append((h, merges.get((symbols[h], symbols[i]))))
            for leaf, merge in changed:
                at = size + leaf
                value = merge[0] << shift | leaf if merge else _NO_MERGE
                if tree[at] == value:
                    continue
                tree[at] = value
                while at > 1:
                    other = tree[at ^ 1]
                    if other < value:
                        value = other
                    at >>= 1
                    if tree[at] == value:
                        break
                    tree[at] = value
        return [s for s in symbols if s >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or no merge; a symbol below 0 has none."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        found = (self.pairs[at] == pairs) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_order[np.minimum(at, len(self.pair_order) - 1)], _NO_MERGE)

    def encode_short_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """As :meth:`encode_piece` for many pieces of similar length at once: one tree a row."""
        count, lengths = len(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))
        size = 1 << int(lengths.max()).bit_length()
        shift = size.bit_length() - 1
        flat = np.array(self.byte_ids, dtype=np.int64)[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        # Column `size` stands for "no neighbour" on either side.
        symbols = np.full((count, size + 1), -1, dtype=np.int64)
        symbols[:, :size][np.arange(size) < lengths[:, None]] = flat
        after = np.tile(np.minimum(np.arange(1, size + 2), size), (count, 1))
        before = np.tile(np.append(np.arange(-1, size - 1) % (size + 1), size), (count, 1))
        places = np.arange(size)

        def leaves(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(ranks == _NO_MERGE, _NO_MERGE, ranks << shift | at)

        tree = np.full((count, 2 * size), _NO_MERGE, dtype=np.int64)
        tree[:, size:] = leaves(self._ranks(symbols[:, :-1], symbols[:, 1:]), places)
        width = size
        while width > 1:
            tree[:, width // 2:width] = np.minimum(tree[:, width:2 * width:2], tree[:, width + 1:2 * width:2])
            width //= 2
        while len(row := np.flatnonzero(tree[:, 1] != _NO_MERGE)):
            root = tree[row, 1]
            i = root & (size - 1)
            j = after[row, i]
            k, h = after[row, j], before[row, i]
            own = self.merged[root >> shift]
            symbols[row, i], symbols[row, j] = own, -1
            after[row, i], before[row, k] = k, i
            tree[row, size + i] = leaves(self._ranks(own, symbols[row, k]), i)
            tree[row, size + j] = _NO_MERGE
            left = np.flatnonzero(h < size)
            tree[row[left], size + h[left]] = leaves(self._ranks(symbols[row[left], h[left]], own[left]), h[left])
            rows, node = np.concatenate((row, row, row[left])), np.concatenate((i, j, h[left])) + size
            for _ in range(shift):
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        kept = symbols >= 0
        ids, ends = symbols[kept].astype(np.int32).tobytes(), [0, *(4 * np.cumsum(kept.sum(axis=1))).tolist()]
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def _learn(self, words: set[str]) -> None:
        """Encode words and remember them."""
        split = {w: self.pieces.findall(w) for w in words}
        new = {p: p.encode() for p in set().union(*split.values())}
        ids: dict[str, bytes] = {}
        by_size: dict[int, list[str]] = {}
        for piece, raw in new.items():
            if len(raw) > SHORT:
                ids[piece] = np.array(self.encode_piece(piece), dtype=np.int32).tobytes()
            else:
                by_size.setdefault(len(raw).bit_length(), []).append(piece)
        for pieces in by_size.values():
            for start in range(0, len(pieces), 4096):
                part = pieces[start:start + 4096]
                ids.update(zip(part, self.encode_short_pieces([new[p] for p in part])))
        self.seen.update((w, b"".join(map(ids.__getitem__, pieces))) for w, pieces in split.items())
        self.seen_chars += sum(map(len, words))

    def _words(self, text: str) -> list[str]:
        """The text cut where pieces always begin: around special tokens, and
        before a single space between two words."""
        words: list[str] = []
        for part in self.at_special.split(text) if self.special else [text]:
            if part in self.special or "\0" in part or _SPACES_MEET(part):
                words.append(part)
            elif part:
                words.extend(part.replace(" ", "\0 ").split("\0"))
        return words

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the strings of special tokens become those tokens."""
        if self.seen_chars > REMEMBERED:
            self.forget()
        split = [self._words(t) for t in texts]
        if new := set().union(*split) - self.seen.keys():
            self._learn(new)
        return [np.frombuffer(b"".join(map(self.seen.__getitem__, words)), dtype=np.int32) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids, special tokens included; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_SPACES_MEET = re.compile(r"\s\s").search
_LOADED: dict[int, BytePairs] = {}


def _loaded(vocabulary: str) -> BytePairs:
    """One encoder for each worker process and vocabulary, kept between tasks."""
    key = hash(vocabulary)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = BytePairs(vocabulary)
    return _LOADED[key]


def encoded_batches(rows: Iterator[pa.RecordBatch], coder: BytePairs, text_col: str, others: list[str]) -> Iterator[pa.RecordBatch]:
    """The columns ``others`` of each row, with its tokens and the text decoded from them."""
    try:
        for batch in rows:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = coder.encode_batch([t or "" for t in part.column(text_col).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                texts = pa.array([coder.decode(i.tolist()) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in others], tokens, texts],
                                                 [*others, "token_ids", "decoded_text"])
    finally:
        coder.forget()
        release_memory()


def encoded(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """All rows and columns with ``token_ids`` and ``decoded_text`` added.

    A null text counts as empty, and an empty one has no tokens. Columns of
    those two names are replaced.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(spark.read.text(vocabulary_path, wholetext=True).first()[0])

    others = [c for c in docs.columns if c not in ("token_ids", "decoded_text")]
    schema = docs.select(*[f"`{c}`" for c in others]).schema.add("token_ids", ArrayType(IntegerType())).add(
        "decoded_text", StringType())
    return docs.mapInArrow(lambda rows: encoded_batches(rows, _loaded(vocabulary.value), text_col, others), schema)


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per document: number of tokens and digests of its ids and of the text decoded from them."""
    return encoded(docs.select("doc_id", "text"), vocabulary_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary's path in a folder, by default the one that TOKENIZER_DIR names."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return token_digests(read_table(spark, tables_dir, "documents"), vocabulary_path())
