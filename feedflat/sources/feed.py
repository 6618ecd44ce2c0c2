"""The landed feed: current records, file landings and per-record XML parsing."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflat.functions.expr import let
from feedflat.operators.lookups import bounded_broadcast
from feedflat.sources.schema import CORRUPT_COLUMN, EVENT_SCHEMA_WITH_CORRUPT, ROW_TAG, XML_OPTIONS, coded_elements

RECORD_KEY = ["file_name", "record_no"]
LANDED_KEY = [*RECORD_KEY, "landed_at"]


def read_table(spark, tables_dir: str, name: str) -> DataFrame:
    """One table of the feed, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def current_feed_records(events: DataFrame) -> DataFrame:
    """Keep each file's latest landing and drop loader repeats.

    A later landing of a file replaces the earlier one in full. The latest
    landing per file is a map-side-combined aggregate (one row per file, so a
    file holding a third of all records costs nothing extra); Spark broadcasts
    it when its measured size allows and falls back to a sort-merge join with
    skew splitting otherwise. Repeats are rows equal in (file_name, landed_at,
    record_no), which the feed guarantees to be copies, so the payload is not
    part of the shuffle key.
    """
    latest = events.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    current = events.join(latest, ["file_name", "landed_at"], "left_semi")
    return current.dropDuplicates(["file_name", "record_no", "landed_at"]).select(
        "file_name", "record_no", "landed_at", "payload"
    )


def latest_file_landings(feed_files: DataFrame) -> DataFrame:
    """One row per file name: its latest landing, the source system of that
    landing and the number of landings."""
    ranked = feed_files.groupBy("file_name").agg(
        F.max_by(F.struct("landed_at", "src_sys"), "landed_at").alias("latest"),
        F.count(F.lit(1)).alias("landings"),
    )
    return ranked.select(
        "file_name",
        F.col("latest.landed_at").alias("landed_at"),
        F.col("latest.src_sys").alias("src_sys"),
        "landings",
    )


# Comments, character data and processing instructions, which may hold anything, tags included.
_OPAQUE = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
_DOCTYPE = r"(?:<!DOCTYPE[^\[>]*(?:\[[^\]]*\]\s*)?>\s*)?"
_ROOT_OPEN = rf"^\s*{_DOCTYPE}<{ROW_TAG}(?:[\s/>])"
# The patterns start with the tag as it is written, which a search finds much faster than Spark's functions on text do.
_ROOT_END = f"</{ROW_TAG}"
_END_BEFORE_MORE = rf"{_ROOT_END}(?!\s*>\s*$)"
_EMPTY_ROOT = rf"^\s*{_DOCTYPE}<{ROW_TAG}(?:\s[^<>]*)?/>\s*$"


def _one_root(payload: Column) -> Column:
    """The text is one root element, with nothing but white space, comments,
    processing instructions and a document type around it.

    The parser reads up to the end of the first element and ignores the rest,
    so what follows the root's end tag is checked here.
    """
    opaque = payload.contains("!") | payload.contains("?")
    bare = F.when(opaque, F.regexp_replace(payload, _OPAQUE, "")).otherwise(payload)

    def checked(text: Column) -> Column:
        closed = text.rlike(_ROOT_END) & ~text.rlike(_END_BEFORE_MORE)
        return text.rlike(_ROOT_OPEN) & (closed | text.rlike(_EMPTY_ROOT))

    return let(bare, checked)


# Stands before blanks that the parser would drop; private characters, so that no text holds them.
_KEEP = "\ue000\uf8ff"
_ATTRIBUTES = r"""(?:\s+[\w:.-]+\s*=\s*(?:"[^"]*"|'[^']*'))*\s*"""
# Each blank text holds one of these. They start with characters that are rare in a record, which makes looking
# for them much cheaper than for the text.
_BLANK_SIGNS = (" </", "\t", "\r", "\n", "&#", "![CDATA[")
_BLANK_TEXT = r"(?:\s|&#(?:9|10|13|32|x9|x0*[aAdD]|x20);|<!\[CDATA\[\s*\]\]>)+"


def _parsed_with_blanks(payload: Column, schema) -> Column:
    """The parsed record with the text of coded elements as written.

    The parser drops such a text when it is made of white space only. It is
    therefore marked before parsing; the few records that have one are rebuilt
    without the mark.
    """
    coded = coded_elements(schema)
    if not coded:
        return F.from_xml(payload, schema, XML_OPTIONS)
    blank = rf"(<(?:{'|'.join(coded)}){_ATTRIBUTES}>)({_BLANK_TEXT}</)"

    def parse(marked: Column) -> Column:
        def unmarked(parsed: Column) -> Column:
            text = F.replace(F.to_json(parsed), F.lit(_KEEP), F.lit(""))
            rebuilt = F.from_json(text, schema, {"columnNameOfCorruptRecord": "_none"})
            return F.when(marked.contains(_KEEP) & parsed[CORRUPT_COLUMN].isNull(), rebuilt).otherwise(parsed)

        return let(F.from_xml(marked, schema, XML_OPTIONS), unmarked)

    may_be_blank = reduce(or_, [payload.contains(sign) for sign in _BLANK_SIGNS])
    marked = let(F.regexp_replace(payload, blank, f"$1{_KEEP}$2"), parse)
    return F.when(may_be_blank, marked).otherwise(F.from_xml(payload, schema, XML_OPTIONS))


def parsed_struct(payload: Column, schema=EVENT_SCHEMA_WITH_CORRUPT) -> Column:
    """The parsed record and its root-element check, computed together.

    ``schema`` is the event schema with the unparseable-text slot, whole or
    cut down (:func:`feedflat.sources.schema.pruned_event_schema`).
    """
    return F.struct(
        _parsed_with_blanks(payload, schema).alias("parsed"),
        _one_root(payload).alias("root_ok"),
    )


def unpack_parsed(df: DataFrame, col: str) -> DataFrame:
    """Replace the :func:`parsed_struct` column ``col`` by ``well_formed`` and ``event``."""
    p = F.col(col)
    ok = p["parsed"].isNotNull() & p["parsed"][CORRUPT_COLUMN].isNull() & p["root_ok"]
    return (
        df.withColumn("well_formed", ok)
        .withColumn("event", F.when(F.col("well_formed"), p["parsed"].dropFields(CORRUPT_COLUMN)))
        .drop(col)
    )


def parse_current_records(events: DataFrame, partitions: int | None = None, facts=None,
                          schema=EVENT_SCHEMA_WITH_CORRUPT) -> DataFrame:
    """Current records (see :func:`current_feed_records`), parsed by :func:`parse_records`."""
    latest = bounded_broadcast(events.groupBy("file_name").agg(F.max("landed_at").alias("landed_at")))
    return parse_records(events.join(latest, ["file_name", "landed_at"], "left_semi"), partitions, facts, schema)


def _evenly_held(records: DataFrame) -> bool:
    """Whether no partition holds more than twice its even share of the records."""
    sizes = records.groupBy(F.spark_partition_id()).count()
    largest, total = sizes.agg(F.max("count"), F.sum("count")).first()
    return largest is not None and largest * records.sparkSession.sparkContext.defaultParallelism <= 2 * total


def _without_repeats(records: DataFrame) -> DataFrame:
    """One of each record, where only records that come more than once are moved."""
    same = [F.col(c).eqNullSafe(F.col(f"__repeated_{c}")) for c in LANDED_KEY]
    repeated = records.groupBy(*[F.col(c).alias(f"__repeated_{c}") for c in LANDED_KEY]).count().where("count > 1").drop("count")
    repeated = bounded_broadcast(repeated)
    once = records.join(repeated, same, "left_anti")
    return once.unionByName(records.join(repeated, same, "left_semi").dropDuplicates(LANDED_KEY))


def parse_records(events: DataFrame, partitions: int | None = None, facts=None,
                  schema=EVENT_SCHEMA_WITH_CORRUPT) -> DataFrame:
    """The records of every landing in ``events``, loader repeats removed, parsed.

    The payloads are by far the largest part of the feed, so records are parsed
    where they are read. Only when few partitions hold most of them, or
    ``partitions`` asks for it, are they first spread over all tasks by their key.

    The parsed record comes out of a one-element array, which keeps later filters
    on parsed fields from being pushed below the parse, where Catalyst would copy
    the parser into every field reference.

    ``facts`` maps the parsed record (a struct Column) to named columns that
    are computed once per record in the same place, for values that several
    later filters and projections use. ``schema`` is the read schema (see
    :func:`parsed_struct`); a job that reads a few blocks parses only those.
    """
    records = events.select(*LANDED_KEY, "payload")
    if partitions is None and _evenly_held(records):
        records = _without_repeats(records)
    else:
        # Hash-partitioning on the full record key spreads a large file over all
        # tasks; removing repeats reuses this partitioning, so it is the only shuffle.
        spread = records.repartition(*LANDED_KEY) if partitions is None else records.repartition(partitions, *LANDED_KEY)
        records = spread.dropDuplicates(LANDED_KEY)

    def with_facts(p: Column) -> Column:
        extra = facts(p["parsed"]) if facts else {}
        return F.struct(p.alias("__p"), *[c.alias(n) for n, c in extra.items()])

    one = F.transform(F.array(parsed_struct(F.col("payload"), schema)), with_facts)
    return unpack_parsed(records.select(*LANDED_KEY, F.explode(one).alias("__r")).select(*LANDED_KEY, "__r.*"), "__p")


# Latest landing of each file, loader repeats counted once.
CURRENT_FEED_RECORDS_SQL = """
SELECT DISTINCT e.file_name, e.record_no, e.landed_at, e.payload
FROM commission_events e
JOIN (SELECT file_name, max(landed_at) AS landed_at FROM commission_events GROUP BY file_name) l
  ON e.file_name = l.file_name AND e.landed_at = l.landed_at
"""
