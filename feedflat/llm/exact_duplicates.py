"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size. Equal blocks get the same integer
name and different blocks different ones; then adjacent pairs of names are
named in the same way, again and again, until one name is left for each text.
Two texts are equal exactly when they need the same number of rounds and end
with the same name.

Blocks are addressed by a 128-bit hash, so that only narrow rows travel after
the first round. The hash is never trusted: every distinct block is compared
with the others at its address, and if two of them meet there, all blocks are
addressed anew with another seed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflat.functions.expr import let
from feedflat.llm.tables import BLANKS, read_table, stored

BLOCK_BYTES = 16384
#: Names are given out in this many independent ranges, each sorted on its own.
NAME_RANGES = 1 << 16
NAMES_PER_RANGE = 1 << 40


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def fixed_blocks(text: Column, block_bytes: int) -> Column:
    """The UTF-8 bytes of a text cut into blocks; an empty text is one empty block."""
    return let(F.encode(text, "UTF-8"), lambda b: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length(b) / block_bytes).cast("int") - 1, F.lit(0))),
        lambda i: F.substring(b, i * block_bytes + 1, F.lit(block_bytes))))


def _address(seed: int, *values: Column) -> list[Column]:
    return [F.xxhash64(F.lit(2 * seed + half), *values).alias(name) for half, name in enumerate(("hi", "lo"))]


def _named(values: DataFrame, *keys: str) -> DataFrame:
    """Distinct keys with integer names: sort each range of keys, and number them."""
    in_range = Window.partitionBy("range").orderBy(*keys)
    return (values.select(*keys).distinct()
            .withColumn("range", F.pmod(F.xxhash64(*keys), F.lit(NAME_RANGES)))
            .withColumn("name", F.col("range") * NAMES_PER_RANGE + F.row_number().over(in_range))
            .drop("range"))


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: ``row``, the id, ``text_sha256``, and the text's
    identity as ``rounds`` and ``name``."""
    text = normalised(F.col(text_col))
    texts = docs.select(F.col(id_col), text.alias("text"))
    for seed in count():
        blocks = texts.select(F.explode(fixed_blocks(F.col("text"), block_bytes)).alias("block"))
        shared = blocks.select(*_address(seed, F.col("block")), "block").distinct().groupBy("hi", "lo").count()
        if shared.where("count > 1").isEmpty():
            break
    facts = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col),
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(fixed_blocks(F.col("text"), block_bytes),
                    lambda b: F.struct(*_address(seed, b))).alias("blocks")), "block-addresses")

    items = facts.select("row", F.posexplode("blocks").alias("at", "block")).select("row", "at", "block.*")
    items = stored(items.join(_named(items, "hi", "lo"), ["hi", "lo"]).select("row", "at", "name"), "block-names")
    longest = facts.agg(F.max(F.size("blocks"))).first()[0] or 1
    done, rounds = [], 0
    while longest > 1:
        alone = items.groupBy("row").agg(F.max("at").alias("last")).where("last = 0").select("row")
        done.append(items.join(alone, "row", "left_semi").select("row", F.lit(rounds).alias("rounds"), "name"))
        pairs = (items.join(alone, "row", "left_anti").groupBy("row", F.expr("at div 2").cast("int").alias("at"))
                 .agg(F.coalesce(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))), F.lit(0)).alias("left"),
                      F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(0)).alias("right")))
        items = stored(pairs.join(_named(pairs, "left", "right"), ["left", "right"]).select("row", "at", "name"),
                       "pair-names")
        longest, rounds = (longest + 1) // 2, rounds + 1
    names = items.select("row", F.lit(rounds).alias("rounds"), "name")
    for part in done:
        names = names.unionByName(part)
    return facts.drop("blocks").join(names, "row")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which rows hold the same text, white space aside, and which one stays.

    Returns one row per input row: the id, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text. A null text equals an empty one. Rows without an id stay only if no
    row of their group has one. Of rows that repeat both id and text, one
    stays. Other columns are ignored, and an empty table gives an empty result.
    """
    rows = stored(text_identities(docs, id_col, text_col, block_bytes), "text-identities")
    groups = rows.groupBy("rounds", "name").agg(
        F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("keep_id"),
                       F.col("row").alias("keep_row"))).alias("first"),
        F.count("*").alias("group_size"))
    return (rows.join(groups, ["rounds", "name"])
            .select(F.col(id_col), F.col("first.keep_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("first.keep_row")).alias("kept"), "text_sha256"))


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns."""
    stamp = lambda sha: F.concat_ws(":", F.col(id_col).cast("string"), sha)
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(stamp(F.col("text_sha256")).alias("_stamp"))
    own = docs.withColumn("_stamp", stamp(F.sha2(normalised(F.col(text_col)), 256)))
    return own.join(kept, "_stamp", "left_semi").dropDuplicates(["_stamp"]).drop("_stamp")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
