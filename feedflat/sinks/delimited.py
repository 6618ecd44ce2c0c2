"""Pipe-delimited batch files: the published format of the extract.

A header line of column names starts every written file; fields are joined by
``|``; a field is quoted only when it holds ``|``, a double quote or a line
break, with inner quotes doubled; empty and null both print as an empty
field; blanks, tabs and a field's own line breaks are kept as they are; lines
end with CRLF; text is UTF-8. Lines are built as expressions and written by
Spark's text writer, which adds nothing but the line end (its CSV writer would
rewrite line breaks within fields). Each task writes its own part file and
nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from feedflat.functions.expr import let

SEPARATOR = "|"
LINE_END = "\r\n"

READ_OPTIONS = {
    "header": "true",
    "sep": SEPARATOR,
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # No comment character, so that no line is skipped.
    "comment": "\u0001",
    # A field may hold line breaks, and be of any length.
    "multiLine": "true",
    "maxCharsPerColumn": "-1",
    # Named, so that line breaks within fields are left alone.
    "lineSep": LINE_END,
}
# monotonically_increasing_id puts a row's place within its partition below this bit.
_PARTITION_SHIFT = 33


def _field(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[|"\r\n]'), quoted).otherwise(F.coalesce(value, F.lit("")))


def delimited_line(columns: Sequence[str]) -> Column:
    """A row's columns as one line, without its line end."""
    # One small expression for all columns; a copy for each makes the generated code too long.
    fields = F.array(*[F.col(f"`{c}`").cast("string") for c in columns])

    def checked(plain: Column) -> Column:
        # Few rows have a field to quote, so most need no look at each field.
        separators = F.length(plain) - F.length(F.replace(plain, F.lit(SEPARATOR), F.lit("")))
        quoted = plain.contains('"') | plain.contains("\r") | plain.contains("\n") | (separators >= len(columns))
        return F.when(quoted, F.array_join(F.transform(fields, _field), SEPARATOR)).otherwise(plain)

    return let(F.array_join(fields, SEPARATOR, ""), checked)


def header_line(columns: Sequence[str]) -> Column:
    return F.concat_ws(SEPARATOR, *[_field(F.lit(c)) for c in columns])


def delimited_sink(df: DataFrame, path: str, columns: Sequence[str] | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` (its ``columns``, in order) as pipe-delimited text under ``path``.

    Every column is written as text. A table without rows gives one file with
    the header alone.
    """
    columns = list(columns or df.columns)
    header = header_line(columns)
    # The header goes before the first row of each partition, which makes one file.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _PARTITION_SHIFT) - 1))
    rows = Observation()
    lines = df.select(delimited_line(columns).alias("line")).select(
        F.when(place == 0, F.concat(header, F.lit(LINE_END), F.col("line"))).otherwise(F.col("line")).alias("line"))
    lines.observe(rows, F.count("*").alias("n")).write.mode(mode).option("lineSep", LINE_END).text(path)
    if not rows.get["n"]:
        df.sparkSession.range(1, numPartitions=1).select(header.alias("line")).write.mode(mode).option(
            "lineSep", LINE_END).text(path)
    return path


def read_delimited(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The rows of written files, all columns as text. Folders named
    ``<column>=<value>`` below the path come back as columns.

    A field may hold line breaks, so each file is read by one task.
    """
    reader = spark.read.options(**READ_OPTIONS, maxColumns=str(max(len(columns), 20480)))
    reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def read_delimited_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of written files as they stand there, one ``line`` for
    each row; a line break within a field stays within its line."""
    pieces = spark.read.option("lineSep", LINE_END).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"))
    before = Window.partitionBy("file").orderBy("block", "id").rowsBetween(Window.unboundedPreceding, -1)
    upto = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # A piece starts a line when all quotes before it are closed.
    starts = pieces.withColumn("starts", F.coalesce(F.sum(quotes).over(before), F.lit(0)) % 2 == 0)
    numbered = starts.withColumn("line_no", F.count_if("starts").over(upto)).where("line_no > 1")
    lines = numbered.groupBy("file", "line_no").agg(F.array_sort(F.collect_list(F.struct("block", "id", "value"))).alias("parts"))
    return lines.select(F.array_join("parts.value", LINE_END).alias("line"))
