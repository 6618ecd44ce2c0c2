"""Lines that recur across documents: all their copies go but one document's.

Every long enough line is known by a 128-bit hash of its key. The hashes are
range-partitioned together with their documents, so that a line held by a large
share of all documents spreads over many tasks, and sorted by document and
position; each task then streams past a line's documents and leaves one count
and one last document for it. Lines to drop go back to their documents as
compressed bitmaps, never as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflat.functions.expr import let
from feedflat.llm.tables import read_table, stored

#: Shortest key, in code points, of a line that can be dropped.
MIN_CHARS = 40
#: Number of documents from which on a line counts as repeated.
MIN_DOCS = 5
#: No more lines than this can each make up the same share of all lines; only these are broadcast.
COMMON_LINES = 10_000
_WORD = 64
_BLANKS = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The text cut at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER)


def _stamp(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _long_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row for each line that is long enough: its document, position and hash."""
    text = F.col(f"`{text_col}`")
    hashed = F.transform(lines_of(text), lambda line, at: let(line_key(line), lambda key: F.when(
        F.char_length(key) >= min_chars,
        F.struct(at.alias("at"), F.xxhash64(F.lit(0), key).alias("hi"), F.xxhash64(F.lit(1), key).alias("lo")))))
    return docs.select(F.col(f"`{id_col}`").alias("doc"), _stamp(text).alias("stamp"),
                       F.explode(F.filter(hashed, lambda x: x.isNotNull())).alias("line")).select("doc", "stamp", "line.*")


def _repeated(lines: DataFrame, min_docs: int) -> DataFrame:
    """Hashes found in enough documents, with the number of them and the largest id."""
    place = ["hi", "lo", "doc", "stamp"]
    in_document = F.row_number().over(Window.partitionBy(*place).orderBy("at"))
    firsts = lines.repartitionByRange(*place).withColumn("nth", in_document).where("nth = 1")
    return firsts.groupBy("hi", "lo").agg(F.count("*").alias("docs"), F.max("doc").alias("keeper")).where(
        F.col("docs") >= min_docs)


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                  min_docs: int = MIN_DOCS) -> DataFrame:
    """Which lines of which documents go.

    Returns a row (``doc``, ``stamp``, ``words``) for every document that
    loses a line: its id, a hash of its text, and a bitmap that maps a word's
    number to 64 lines' bits, set where a line goes. Words without a set bit
    are left out. Rows equal in id and text count as one document. The largest
    id keeps a line; if only documents without an id hold it, all keep it.
    """
    lines = stored(_long_lines(docs, id_col, text_col, min_chars), "long-lines")
    repeated = stored(_repeated(lines, min_docs), "repeated-lines")
    # All lines together bound how many can be this common, whatever the table's size.
    common = F.col("docs") > max(min_docs, lines.count() // COMMON_LINES)
    often = F.broadcast(repeated.where(common))
    found = lines.join(often, ["hi", "lo"]).unionByName(
        lines.join(often, ["hi", "lo"], "left_anti").join(repeated.where(~common), ["hi", "lo"]))
    gone = found.where(F.col("keeper").isNotNull() & ~F.col("doc").eqNullSafe(F.col("keeper")))
    words = gone.groupBy("doc", "stamp", F.expr(f"at div {_WORD}").cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, at % {_WORD})")).alias("bits"))
    return words.groupBy("doc", "stamp").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))


def with_kept_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                    min_docs: int = MIN_DOCS) -> DataFrame:
    """Every row with its repeated lines taken out of the text.

    Returns ``row`` (all columns of the input as a struct), ``kept_text``,
    ``n_lines`` (before) and ``n_dropped``. A null text counts as empty. A
    document may lose all its lines; its kept text is then empty. An empty
    table gives an empty result.
    """
    gone = dropped_lines(docs, id_col, text_col, min_chars, min_docs)
    row = F.col("row")
    own_text = F.coalesce(row[text_col], F.lit(""))
    joined = docs.select(F.struct("*").alias("row")).join(
        gone, row[id_col].eqNullSafe(F.col("doc")) & (_stamp(row[text_col]) == F.col("stamp")), "left")

    def kept(lines: Column) -> Column:
        # One long for every 64 lines, so that each line finds its bit at once.
        every = F.transform(F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / _WORD).cast("int")),
                            lambda word: F.coalesce(F.try_element_at("words", word), F.lit(0).cast("long")))
        return let(every, lambda bits: F.filter(lines, lambda _, at: F.getbit(
            F.get(bits, F.floor(at / _WORD).cast("int")), at % _WORD) == 0))

    lines = lines_of(own_text)
    loses = F.col("words").isNotNull()
    return (joined.withColumn("kept", F.when(loses, let(lines, kept)))
            .select("row", F.when(loses, F.array_join("kept", "\n")).otherwise(own_text).alias("kept_text"),
                    F.size(lines).cast("long").alias("n_lines"),
                    F.when(loses, F.size(lines) - F.size("kept")).otherwise(0).cast("long").alias("n_dropped")))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns, with repeated lines gone from the text."""
    found = with_kept_lines(docs, id_col, text_col)
    return found.select(*[F.col("kept_text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many go, and a digest of the text that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_kept_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
