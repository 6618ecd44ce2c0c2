"""Aligning the tokens of two tokenizers over the same bytes.

Both tokenizers cut the same bytes into intervals. Sorted together by their
starts, the intervals fall into groups that end where a start reaches the
largest end so far: there, both have a token border. Within a group, tokens
whose intervals overlap are linked.

Documents are worked on in blocks. Each block lists its different token pairs
once, so that counting a pair's documents in the whole corpus, and bringing
the counts back, moves one row for a block's pair instead of one for every link.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflat.llm.byte_pairs import VOCABULARY_FILE, byte_symbols
from feedflat.llm.tables import read_table, stored

PIECES_FILE = "piece_bpe_32k.model"
#: Documents of a block, unless they are long.
BLOCK_DOCS = 4096
#: Characters from which on a block is full.
BLOCK_CHARS = 4_000_000
#: Blocks that are written or read at once; each is a row of some megabytes.
BLOCKS_AT_ONCE = 4
#: Characters that are tokenised at once.
STEP_CHARS = 250_000
#: Words that are tokenised as one text.
WORDS_AT_ONCE = 512
#: Characters of words that a worker remembers before it starts anew.
REMEMBERED = 1 << 21
#: Token ids stay below this number, so that two of them fit one long beside a text's place among those aligned at once.
MAX_ID = 1 << 20

_PAIRS = "block long, pairs array<long>, pair_docs array<int>"
_DOCS = "n_a array<int>, n_b array<int>, n_groups array<int>, groups_sha256 array<string>, n_pairs array<int>"


#: Before a single space between two words, both tokenizers always have a token border.
WORD_BORDER = re.compile(r"(?<=\S)(?= \S)")


class Aligner:
    """Two tokenizers with the bytes of each of their tokens.

    Words recur, so the alignment of those seen lately is remembered: a word's
    number leads to its counts, its groups' ids as text, and its links.
    """

    def __init__(self, byte_vocabulary: str, piece_model: bytes) -> None:
        self.a = tokenizers.Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        to_byte = byte_symbols()
        self.a_bytes = [bytes(map(to_byte.get, t)) if t is not None and set(t) <= to_byte.keys() else (t or "").encode()
                        for t in map(self.a.id_to_token, range(self.a.get_vocab_size()))]
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.vocab_size())]
        self.sizes = [np.array([len(t) for t in known], dtype=np.int64) for known in (self.a_bytes, self.b_bytes)]
        # Every id with each separator that can stand before it.
        self.written = np.array([sep + str(i) for sep in ("", ",", "|", ";") for i in range(max(map(len, self.sizes)))], dtype=object)
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        # For each word: tokens of both sides, groups, and whether its bytes are kept; and where its links end.
        self.facts, self.ends, self.pairs = np.zeros((0, 4), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def tokens(self, words: list[str]) -> list[tuple[list[int], list[int]]]:
        """Both tokenizers' ids of texts that start with a space; none where either loses a byte."""
        found = []
        ours = self.a.encode_batch_fast(words, add_special_tokens=False)
        theirs = self.b.encode([w[1:] for w in words], num_threads=1)
        for word, a, b in zip(words, ours, theirs):
            raw, a = word.encode(), a.ids
            kept = b"".join(map(self.a_bytes.__getitem__, a)) == raw == b"".join(map(self.b_bytes.__getitem__, b))
            found.append((a, b) if kept else ([], []))
        return found

    def tokens_in_a_row(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both tokenizers, the ids of all words one after the other, and each word's number of tokens.

        The words are read as one text, which is much faster than one by one. Where
        that text has no border between two words or loses a byte, they are read alone.
        """
        text = "".join(words)
        raw, borders = text.encode(), np.cumsum([len(w.encode()) for w in words])
        found = []
        for ids, known, sizes in ((self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.a_bytes, self.sizes[0]),
                                  (self.b.encode(text[1:]), self.b_bytes, self.sizes[1])):
            if b"".join(map(known.__getitem__, ids)) != raw:
                break
            ids = np.array(ids, dtype=np.int64)
            ends = np.cumsum(sizes[ids])
            upto = np.searchsorted(ends, borders, side="right")
            if (ends[upto - 1] != borders).any():
                break
            found.append((ids, np.diff(upto, prepend=0)))
        return found if len(found) == 2 else self.tokens_alone(words)

    def tokens_alone(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """As :meth:`tokens_in_a_row`, each word read as a text of its own."""
        sides = zip(*self.tokens(words))
        return [(np.array([i for ids in side for i in ids], dtype=np.int64), np.array([*map(len, side)], dtype=np.int64))
                for side in sides]

    def learn(self, words: list[str]) -> None:
        """Align new words, all side by side."""
        # White space at either end would meet that of the next word.
        alone = [w for w in words if w[1:2].isspace() or w[-1].isspace()]
        in_a_row = list(set(words).difference(alone))
        words = in_a_row + alone
        found = [self.tokens_in_a_row(in_a_row[n:n + WORDS_AT_ONCE]) for n in range(0, len(in_a_row), WORDS_AT_ONCE)]
        found += [self.tokens_alone(alone)] if alone else []
        ids, owner, starts, ends = [], [], [], []
        for side in (0, 1):
            ids.append(np.concatenate([f[side][0] for f in found]))
            owner.append(np.repeat(np.arange(len(words)), np.concatenate([f[side][1] for f in found])))
            # Words lie one behind the other; both sides have the same bytes.
            ends.append(np.cumsum(self.sizes[side][ids[side]]))
            starts.append(ends[side] - self.sizes[side][ids[side]])
        first = np.searchsorted(ends[1], starts[0], side="right")
        over = np.searchsorted(starts[1], ends[0], side="left") - first
        a = np.repeat(np.arange(len(first)), over)
        b = np.arange(len(a)) - np.repeat(np.cumsum(over) - over, over) + first[a]
        links = np.bincount(owner[0][a], minlength=len(words))
        self.pairs = np.concatenate((self.pairs, ids[0][a] * MAX_ID + ids[1][b]))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(links)))
        n_groups, groups = self._groups(ids, owner, starts, ends, len(words))
        sizes = [np.bincount(o, minlength=len(words)) for o in owner]
        self.facts = np.concatenate((self.facts, np.stack((*sizes, n_groups, sizes[0] > 0), axis=1)))
        self.numbers.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += groups
        self.chars += sum(map(len, words))

    def _groups(self, ids: list, owner: list, starts: list, ends: list, n_words: int) -> tuple[np.ndarray, list[str]]:
        """Number of groups of each word, and the groups' token ids as text."""
        side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
        ids, owner, starts, ends = (np.concatenate(x) for x in (ids, owner, starts, ends))
        order = np.lexsort((side, starts))
        reach = np.maximum.accumulate(ends[order])
        opens = np.ones(len(order), dtype=bool)
        opens[1:] = starts[order][1:] >= reach[:-1]
        group = np.cumsum(opens)
        # Within a group, all tokens of the first side come before those of the second.
        order = order[np.lexsort((starts[order], side[order], group))]
        side, word = side[order], owner[order]
        separator = np.ones(len(order), dtype=np.int64)
        separator[1:][side[1:] != side[:-1]] = 2
        separator[1:][group[1:] != group[:-1]] = 3
        borders = np.searchsorted(word, np.arange(n_words + 1))
        separator[borders[:-1][np.diff(borders) > 0]] = 0
        written = self.written[separator * (len(self.written) // 4) + ids[order]].tolist()
        texts = ["".join(written[i:j]) for i, j in zip(borders.tolist(), borders[1:].tolist())]
        return np.bincount(word[np.flatnonzero(np.diff(group, prepend=0))], minlength=n_words), texts

    def align(self, texts: list[str | None]) -> dict[str, np.ndarray | list]:
        """Counts and digests of each text, and its different links with their numbers."""
        if self.chars > REMEMBERED:
            self.forget()
        split = [WORD_BORDER.split(" " + t) if t else [] for t in texts]
        if new := set().union(*split) - self.numbers.keys():
            self.learn(list(new))
        counts = np.array([len(words) for words in split], dtype=np.int64)
        words = np.array([n for own in split for n in map(self.numbers.__getitem__, own)], dtype=np.int64)
        owner = np.repeat(np.arange(len(texts)), counts)
        facts = self.facts[words]
        whole = np.bincount(owner, weights=facts[:, 3] == 0, minlength=len(texts)) == 0
        facts, words, owner = (x[whole[owner]] for x in (facts, words, owner))
        totals = [np.bincount(owner, weights=facts[:, n], minlength=len(texts)).astype(np.int64) for n in range(3)]
        begins, links = self.ends[words], np.diff(self.ends)[words]
        at = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links - begins, links)
        found, times = np.unique(np.repeat(owner, links) * MAX_ID**2 + self.pairs[at], return_counts=True)
        groups, ends = list(map(self.groups.__getitem__, words.tolist())), np.cumsum(counts * whole).tolist()
        digests = [hashlib.sha256(";".join(groups[i:j]).encode()).hexdigest() if i < j else "" for i, j in zip([0, *ends], ends)]
        return {"n_a": totals[0], "n_b": totals[1], "n_groups": totals[2], "groups_sha256": digests,
                "link_doc": found // MAX_ID**2, "pair": found % MAX_ID**2, "times": times}


_LOADED: dict[int, Aligner] = {}


def _list(values: list | np.ndarray, kind: pa.DataType) -> pa.Array:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None], bool]]:
    """Steps of (ids, texts, whether the block ends here)."""
    docs = chars = 0
    for batch in rows:
        ids, texts, start, step = *batch.columns, 0, 0
        for n, size in enumerate(pc.utf8_length(texts).to_pylist(), 1):
            step += size or 0
            if step >= STEP_CHARS or n == len(texts):
                docs, chars = docs + n - start, chars + step
                full = docs >= BLOCK_DOCS or chars >= BLOCK_CHARS
                # Only a step's texts are copied out of the batch, which may be large.
                yield ids.slice(start, n - start), texts.slice(start, n - start).to_pylist(), full
                docs, chars = (0, 0) if full else (docs, chars)
                start, step = n, 0


def aligned_blocks(docs: DataFrame, byte_vocabulary_path: str, piece_model_path: str, id_col: str, text_col: str) -> DataFrame:
    """One row for each block of documents: their counts, and the block's different
    pairs with the number of its documents that hold each."""
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((
        spark.read.text(byte_vocabulary_path, wholetext=True).first()[0],
        bytes(spark.read.format("binaryFile").load(piece_model_path).select("content").first()[0])))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    schema = f"{_PAIRS}, ids array<{rows.schema['id'].dataType.simpleString()}>, {_DOCS}, links array<int>, times array<int>"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; more threads would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = hash(files.value)
        if key not in _LOADED:
            _LOADED.clear()
            _LOADED[key] = Aligner(*files.value)
        parts: list[tuple[pa.Array, dict]] = []
        number = TaskContext.get().partitionId() << 32
        for ids, texts, full in _blocks(batches):
            parts.append((ids, _LOADED[key].align(texts)))
            if full:
                yield _block_row(number, parts)
                number, parts = number + 1, []
        if parts:
            yield _block_row(number, parts)

    return rows.mapInArrow(blocks, schema)


def _block_row(number: int, parts: list[tuple[pa.Array, dict]]) -> pa.RecordBatch:
    joined = {k: np.concatenate([p[k] for _, p in parts]) for k in ("n_a", "n_b", "n_groups", "pair", "times")}
    pairs, links, docs = np.unique(joined["pair"], return_inverse=True, return_counts=True)
    ids = pa.concat_arrays([i for i, _ in parts])
    columns = {
        "block": pa.array([number], pa.int64()), "pairs": _list(pairs, pa.int64()), "pair_docs": _list(docs, pa.int32()),
        "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
        **{k: _list(joined[k], pa.int32()) for k in ("n_a", "n_b", "n_groups")},
        "groups_sha256": _list([t for _, p in parts for t in p["groups_sha256"]], pa.string()),
        "n_pairs": _list(np.concatenate([np.bincount(p["link_doc"], minlength=len(i)) for i, p in parts]), pa.int32()),
        "links": _list(links, pa.int32()), "times": _list(joined["times"], pa.int32())}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For every linked pair of ids: ``docs``, the documents that hold it, and whether
    that is the most any pair of its first id has (``best``)."""
    counts = (blocks.select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("p"))
              .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.pair_docs").alias("docs")))
    # As many rows as the second vocabulary has tokens, at most.
    of_first = Window.partitionBy(F.expr(f"pair div {MAX_ID}"))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(of_first))


def _scored(block: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of one block, with the corpus-wide counts of their links added up."""
    row = {name: block.column(name).combine_chunks()[0].values for name in block.schema.names if name != "block"}
    links, times, n_pairs = (row[k].to_numpy() for k in ("links", "times", "n_pairs"))
    pairs, docs, best = (answers.column(k).to_numpy() for k in ("pair", "docs", "best"))
    links, times, ends = np.argsort(pairs)[links], times.astype(np.int64), np.cumsum(n_pairs)
    sums = [np.concatenate(([0], np.cumsum(times * w))) for w in (1, best[links], docs[links])]
    totals = [pa.array(s[ends] - s[ends - n_pairs], pa.int64()) for s in sums]
    counts = [row[k].cast(pa.int64()) for k in ("n_a", "n_b", "n_groups")]
    return pa.table([row["ids"], *counts, *totals, row["groups_sha256"]],
                    names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def aligned_tokens(docs: DataFrame, byte_vocabulary_path: str, piece_model_path: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE vocabulary (A) and of a sentencepiece model (B) lie over each text.

    Returns one row per input row: the id, the numbers of tokens ``n_a`` and
    ``n_b``, of groups and of links; ``n_best``, the links to the B id that
    most documents link with the A id; ``count_sum``, the links' document
    counts added up; and ``groups_sha256``, a digest of the ids group by group
    (``a1,a2|b1;a3|b2``). A text that is null or empty, or whose tokens don't
    give back all its bytes, has no tokens: zeros and an empty digest. Rows
    that repeat are documents of their own. Other columns are ignored.
    """
    blocks = stored(aligned_blocks(docs, byte_vocabulary_path, piece_model_path, id_col, text_col), "aligned-blocks",
                    rows_at_once=BLOCKS_AT_ONCE)
    asked = blocks.select("block", F.explode("pairs").alias("pair"))
    # A block's answers are as many as its own pairs, so they fit where the block does.
    answers = asked.join(pair_counts(blocks), "pair").select(F.col("block").alias("for_block"), "pair", "docs", "best")
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    found = blocks.drop("pairs", "pair_docs").groupBy("block").cogroup(answers.groupBy("for_block")).applyInArrow(
        _scored, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return found.withColumnRenamed("id", id_col)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token alignment of every document, with the vocabularies in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_tokens(read_table(spark, tables_dir, "documents"), f"{folder}/{VOCABULARY_FILE}", f"{folder}/{PIECES_FILE}")
