"""N-gram Jaccard join by a blocked sparse matrix product.

Documents are rows and word shingles are columns of a sparse incidence matrix.
Two documents link when the product of their rows, the shingles they share, is
large enough against their sizes. Only such products are computed as can be:

1. The matrix is cut into blocks of columns. A block's task finds the shingles
   that more than one document has and how common each one is.
2. A document of n shingles that links with another shares at least 80% of
   them, so a document with too many shingles of its own links with none. Any
   link also shows among the few rarest shared shingles of both documents;
   these are its keys.
3. Overlaps are accumulated for pairs that meet at a key, and pairs whose sizes
   rule a link out are discarded first. Within a group the first few documents are
   compared with all others; what that joins into one component needs no more
   comparisons. Later rounds take up documents outside a group's largest
   component only, so a group of many copies costs few products each, and no
   link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflat.llm.components import connected_components
from feedflat.llm.shingles import mix, shingle_sets
from feedflat.llm.tables import read_table, release_memory, stored

#: Two documents link when their shared shingles are this many percent of all they have.
SIMILAR_PERCENT = 80
#: A shingle that this many documents of one batch have counts as common
#: without a list of its documents.
COMMON_IN_BATCH = 16
#: Characters of text whose incidence rows are cut together.
BATCH_CHARS = 4 << 20
#: Bytes of text whose shingles make up a block of columns, about.
BLOCK_TEXT = 16 << 20
#: Documents of each group that are compared with all others: in the first
#: round any, and later such as are outside the largest component.
HEADS, OUTSIDERS = 16, 1024
#: Documents of a block of the product, about.
BLOCK_DOCUMENTS = 2048
_COMMON = 255
_BLOCK, _FACTS, _COMMON_ROWS = range(3)
_CUT = "part int, kind int, docs binary, counts binary, grams binary, known binary"
_PARTS = "part int, doc long, n int, sign_a long, sign_b long, docs binary, counts binary, grams binary, levels binary"
_CANDIDATES = "doc long, n int, shared int, grams binary, keys array<long>"
#: Rows without an id get one from here on.
_NO_ID = 1 << 62


def _incidence(rows: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """Cut the incidence matrix into blocks of columns, a batch of documents at a time."""
    ids, texts, held, turn = [], [], 0, 0
    for batch in rows:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            texts.append(text.as_py())
            held += len(texts[-1] or "")
            if held >= BATCH_CHARS:
                yield _cut(ids, texts, blocks, turn)
                ids, texts, held, turn = [], [], 0, turn + 1
                release_memory()
    if ids:
        yield _cut(ids, texts, blocks, turn)
    del ids, texts
    release_memory()


def _cut(ids: list[int], texts: list[str | None], blocks: int, turn: int) -> pa.RecordBatch:
    """One batch's rows for each block: its documents, how many shingles each
    has there, the shingles, and those known to be common.

    Two more rows may go to any block: the sizes and signatures of the
    documents, and their common shingles.
    """
    ids = np.array(ids, dtype=np.int64)
    doc, gram = shingle_sets(texts)
    n = np.bincount(doc, minlength=len(ids))
    ends = np.concatenate(([0], np.cumsum(n)))
    signs = []
    for seed in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(gram ^ np.uint64(seed)))))
        signs.append(sums[ends[1:]] - sums[ends[:-1]])

    unique, place, count = np.unique(gram, return_inverse=True, return_counts=True)
    is_common = count >= COMMON_IN_BATCH
    common = np.flatnonzero(is_common[place])
    rare = np.flatnonzero(~is_common[place])
    block = (gram >> np.uint64(32)) % np.uint64(blocks)
    rare = rare[np.argsort(block[rare], kind="stable")]
    edges = np.searchsorted(block[rare], np.arange(blocks + 1, dtype=np.uint64))
    known = unique[is_common]
    known_block = (known >> np.uint64(32)) % np.uint64(blocks)

    cut = []
    for b in range(blocks):
        own = rare[edges[b]:edges[b + 1]]
        if len(own) or (known_block == b).any():
            docs, counts = np.unique(doc[own], return_counts=True)
            cut.append((b, _BLOCK, ids[docs], counts, gram[own], known[known_block == b]))
    any_block = int(ids[0] + turn) % blocks
    cut.append((any_block, _FACTS, ids, n, signs[0], signs[1]))
    if len(common):
        docs, counts = np.unique(doc[common], return_counts=True)
        cut.append((any_block, _COMMON_ROWS, ids[docs], counts, gram[common], known[:0]))
    part, kind, docs, counts, grams, known = zip(*cut)
    return pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(kind, pa.int32()), pa.array([x.tobytes() for x in docs], pa.binary()),
         pa.array([x.astype(np.int32).tobytes() for x in counts], pa.binary()),
         *(pa.array([x.tobytes() for x in column], pa.binary()) for column in (grams, known))],
        ["part", "kind", "docs", "counts", "grams", "known"])


def _shared_in_block(table: pa.Table, parts: int) -> pa.Table:
    """The shingles of one block that several documents have, with how common
    they are, packed for each part of the documents; and the facts that came along."""
    kinds = table.column("kind").to_numpy()

    def column(kind: int, name: str, type_: type) -> np.ndarray:
        values = table.column(name).filter(pa.array(kinds == kind)).to_pylist()
        return np.frombuffer(b"".join(values), dtype=type_)

    grams, known = column(_BLOCK, "grams", np.uint64), column(_BLOCK, "known", np.uint64)
    row = np.repeat(column(_BLOCK, "docs", np.int64), column(_BLOCK, "counts", np.int32))
    order = np.argsort(grams)
    grams, row = grams[order], row[order]
    starts = np.flatnonzero(_changes(grams))
    times = np.diff(np.append(starts, len(grams)))
    levels = np.minimum(np.log2(times) * 8, _COMMON - 1).astype(np.uint8)
    levels[np.isin(grams[starts], known)] = _COMMON
    levels = np.repeat(levels, times)
    keep = levels > 0

    common = column(_COMMON_ROWS, "grams", np.uint64)
    common_row = np.repeat(column(_COMMON_ROWS, "docs", np.int64), column(_COMMON_ROWS, "counts", np.int32))
    shared = _packed(np.concatenate((row[keep], common_row)), np.concatenate((grams[keep], common)),
                     np.concatenate((levels[keep], np.full(len(common), _COMMON, np.uint8))), parts)
    docs = column(_FACTS, "docs", np.int64)
    none = pa.nulls(len(docs), pa.binary())
    return pa.concat_tables([shared, pa.table({
        "part": _part(docs, parts), "doc": docs, "n": column(_FACTS, "counts", np.int32), "sign_a": column(_FACTS, "grams", np.int64),
        "sign_b": column(_FACTS, "known", np.int64), "docs": none, "counts": none, "grams": none, "levels": none})])


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a sorted array has another value than before."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _part(docs: np.ndarray, parts: int) -> np.ndarray:
    return (mix(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _packed(row: np.ndarray, grams: np.ndarray, levels: np.ndarray, parts: int) -> pa.Table:
    """One row for each part of the documents: their ids, how many shingles each has here, and the shingles."""
    part = _part(row, parts)
    order = np.lexsort((row, part))
    part, row, grams, levels = part[order], row[order], grams[order], levels[order]
    starts = np.flatnonzero(_changes(row))
    docs, counts = row[starts], np.diff(np.append(starts, len(row))).astype(np.int32)
    first = np.flatnonzero(_changes(part))
    ends = np.append(first, len(row))
    at = np.searchsorted(starts, ends)
    none = pa.nulls(len(first), pa.int64())

    def cut(values: np.ndarray, edges: np.ndarray) -> pa.Array:
        return pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())

    return pa.table({"part": part[first], "doc": none, "n": none.cast(pa.int32()), "sign_a": none, "sign_b": none,
                     "docs": cut(docs, at), "counts": cut(counts, at), "grams": cut(grams, ends), "levels": cut(levels, ends)})


def _candidates(packed: pa.Table, first: pa.Table, percent: int) -> pa.Table:
    """Those of one part's documents that may link, each with its shared
    shingles by rarity, and as many of them as keys as any link must show in."""
    column = lambda name, type_: np.frombuffer(b"".join(packed.column(name).to_pylist()), dtype=type_)
    ids, n = first.column("doc").to_numpy(), first.column("n").to_numpy().astype(np.int64)
    order = np.argsort(ids)
    ids, n = ids[order], n[order]
    row = np.repeat(column("docs", np.int64), column("counts", np.int32))
    place = np.searchsorted(ids, row)
    own = np.flatnonzero(np.append(ids, -1)[place] == row)
    place, grams, levels = place[own], column("grams", np.uint64)[own], column("levels", np.uint8)[own]
    order = np.lexsort((grams, levels, place))
    place, grams = place[order], grams[order]
    # Rows that repeat an id may bring a shingle twice.
    once = _changes(place) | _changes(grams)
    place, grams = place[once], grams[once]
    shared = np.bincount(place, minlength=len(ids))
    ends = np.cumsum(shared)
    keys = shared - -(-percent * n // 100) + 1
    found = np.flatnonzero((shared > 0) & (keys > 0))
    lists = [grams[ends[i] - shared[i]:ends[i]] for i in found]
    own_keys = [g[:k].view(np.int64) for g, k in zip(lists, keys[found])]
    edges = np.cumsum([0, *map(len, own_keys)], dtype=np.int32)
    return pa.table({
        "doc": ids[found], "n": n[found].astype(np.int32), "shared": shared[found].astype(np.int32),
        "grams": pa.array([g.tobytes() for g in lists], pa.binary()),
        "keys": pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate([np.zeros(0, np.int64), *own_keys])))})


def _overlaps(pairs: pa.Table, docs: pa.Table, percent: int) -> pa.Table:
    """One block of the product: the links among the pairs asked for.

    A row is spread out over all columns of the block; its products with the
    other rows are then sums over their shingles.
    """
    grams = [np.frombuffer(g, np.uint64) for g in docs.column("grams").to_pylist()]
    lengths = np.array([len(g) for g in grams])
    columns = np.unique(np.concatenate(grams), return_inverse=True)[1]
    starts = np.cumsum(lengths) - lengths
    ids, n = docs.column("doc").to_numpy(), docs.column("n").to_numpy().astype(np.int64)
    order = np.argsort(ids)
    a, b = (order[np.searchsorted(ids[order], pairs.column(c).to_numpy())] for c in "ab")
    by_row = np.argsort(a, kind="stable")
    a, b = a[by_row], b[by_row]
    row, linked = np.zeros(columns.max() + 1, dtype=np.int64), np.zeros(len(a), dtype=bool)
    edges = [*np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1]))).tolist(), len(a)]
    for first, last in zip(edges, edges[1:]):
        own = columns[starts[a[first]]:starts[a[first]] + lengths[a[first]]]
        row[own] = 1
        others = b[first:last]
        ends = np.cumsum(lengths[others])
        places = np.arange(ends[-1]) + np.repeat(starts[others] - ends + lengths[others], lengths[others])
        overlap = np.add.reduceat(row[columns[places]], ends - lengths[others])
        linked[first:last] = 100 * overlap >= percent * (n[a[first]] + n[others] - overlap)
        row[own] = 0
    return pa.table({"a": ids[a[linked]], "b": ids[b[linked]]})


def _links(pairs: DataFrame, docs: DataFrame, blocks: int, percent: int) -> DataFrame:
    """Those of the pairs of a document and a head that are similar enough.

    A pair is compared in the block of one group where both meet. Small groups
    share blocks, and large ones have several, each with all of the group's
    heads. So a document travels once for each group that it is compared in,
    whatever the number of blocks.
    """
    parts = F.ceil(F.col("at.size") / BLOCK_DOCUMENTS)
    block = F.when(parts > 1, F.xxhash64("at.key", F.pmod(F.xxhash64("at.doc"), parts))).otherwise(
        F.pmod(F.xxhash64("at.key"), F.lit(blocks)))
    once = pairs.groupBy(F.least("doc", "head_doc").alias("a"), F.greatest("doc", "head_doc").alias("b")).agg(
        F.min(F.struct("key", "size", "doc")).alias("at"))
    pairs = stored(once.select("a", "b", block.alias("block")), "pairs-to-compare")
    needed = pairs.select(F.col("block").alias("for_block"), F.explode(F.array("a", "b")).alias("doc")).distinct().join(
        docs.select("doc", "n", "grams"), "doc")
    return stored(pairs.groupBy("block").cogroup(needed.groupBy("for_block")).applyInArrow(
        lambda p, d: _overlaps(p, d, percent), "a long, b long"), "similar-pairs")


def _components(docs: DataFrame, percent: int) -> DataFrame:
    """(``node``, ``component``) of the documents that link with another."""
    blocks = -(-docs.count() // BLOCK_DOCUMENTS) or 1
    # From a key on, a document has this many shingles in the order of rarity.
    keys = docs.select("doc", "n", "shared", F.posexplode("keys").alias("at", "key")).select(
        "key", "doc", "n", (F.col("shared") - F.col("at")).alias("rest"))
    groups = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    keys = stored(keys.join(groups, "key", "left_semi"), "similar-keys")
    links = docs.sparkSession.createDataFrame([], "a long, b long")
    labels = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    first = True
    while True:
        members = keys.join(labels, keys["doc"] == labels["node"], "left").select(
            "key", "doc", "n", "rest", F.coalesce("component", "doc").alias("component"))
        parts = members.groupBy("key", "component").agg(F.count("*").alias("size"))
        # Each group's largest component needs no pairs of its own.
        groups = stored(parts.groupBy("key").agg(
            F.sum("size").alias("size"), F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").select("key", "size", "main"), "open-groups")
        if groups.isEmpty():
            return labels
        members = members.join(groups, "key")
        heads = members if first else members.where("component <> main.component")
        heads = heads.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("doc"))).where(
            F.col("place") <= (HEADS if first else OUTSIDERS))
        heads = stored(heads.select("key", *[F.col(c).alias(f"head_{c}") for c in ("doc", "n", "rest", "component")]), "group-heads")
        # All that two documents share comes at or after the first key that they share.
        least = percent * (F.col("n") + F.col("head_n")).cast("long")
        meet = (F.col("component") != F.col("head_component")) & (
            (100 + percent) * F.least("rest", "head_rest").cast("long") >= least)
        found = _links(members.join(heads, "key").where(meet).select("doc", "head_doc", "key", "size"), docs, blocks, percent)
        if not found.isEmpty():
            links = links.unionByName(found)
            labels = connected_components(links)
        # The heads have met everyone in their groups.
        keys = stored(keys.join(heads.select("key", F.col("head_doc").alias("doc")), ["key", "doc"], "left_anti"), "similar-keys")
        first = False


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of documents connected by links between similar ones.

    Returns one row per document: the id, ``n_shingles`` and ``component_id``,
    the smallest id that links lead to. Null and empty texts have no shingles
    and stay alone. Rows that repeat an id count as one document with the
    shingles of all of them; each row without an id is a document of its own,
    and its ids are null. Other columns are ignored.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_TEXT)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID) + F.monotonically_increasing_id()), text_col)
    parts = stored(rows.mapInArrow(lambda batches: _incidence(batches, blocks), _CUT)
                   .repartition(blocks, "part").groupBy("part").applyInArrow(lambda t: _shared_in_block(t, blocks), _PARTS), "shared-shingles")
    facts = parts.where("n is not null").groupBy("doc").agg(*[F.max(c).alias(c) for c in ("part", "n", "sign_a", "sign_b")])
    same = facts.where("n > 0").groupBy("n", "sign_a", "sign_b").agg(F.min("doc").alias("first"))
    facts = stored(facts.join(same, ["n", "sign_a", "sign_b"], "left").select(
        "part", "doc", "n", F.coalesce("first", "doc").alias("first")), "shingle-facts")

    # Documents with equal sets are represented by the first of them.
    first = facts.where("doc = first and n > 0").select("part", "doc", "n")
    packed = parts.where("n is null").select("part", "docs", "counts", "grams", "levels")
    candidates = packed.groupBy("part").cogroup(first.groupBy("part")).applyInArrow(
        lambda p, f: _candidates(p, f, percent), _CANDIDATES)
    labels = _components(stored(candidates, "similar-candidates"), percent)
    named = lambda c: F.when(F.col(c) < _NO_ID, F.col(c))
    return (facts.join(labels, facts["first"] == labels["node"], "left")
            .withColumn("component_id", F.coalesce("component", "first"))
            .select(named("doc").alias(id_col), F.col("n").cast("long").alias("n_shingles"), named("component_id").alias("component_id")))


def without_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns; rows without an id stay."""
    dropped = similar_documents(docs, id_col, text_col).where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
