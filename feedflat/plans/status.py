"""From landed records to classified events.

Every current record gets exactly one status, first match wins:

* ``rejected`` when it is not well-formed or has no transaction type code;
* ``skipped`` when its type code is not allowed for its file's source system;
* ``rejected`` when a validation rule fails or it has no fund allocation;
* ``emitted`` otherwise.

The reasons column lists every failed check of a rejected record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflat.functions import dates as D
from feedflat.functions.expr import per_session
from feedflat.functions.numbers import read_number
from feedflat.operators.lookups import bounded_broadcast, lookup_filter
from feedflat.operators.quality import failed_checks, passes_all
from feedflat.plans import paths as P
from feedflat.plans.rules import EVENT_RULE_BLOCKS, MALFORMED, allocation_rule, event_rules, type_code_rule
from feedflat.sources.feed import latest_file_landings, parse_current_records
from feedflat.sources.schema import pruned_event_schema

EMITTED, SKIPPED, REJECTED = "emitted", "skipped", "rejected"


def event_facts(event, names=None) -> dict:
    """Values several rules and columns need, computed once per event: the
    seven normalized dates and the interest amount as a number (fact
    ``CumInterest``). ``names`` picks some of them; all by default."""
    fields = P.fields_below(event)
    facts = {name: D.normalize_date(c) for name, c in fields["DATE_FIELDS"].items()}
    facts["CumInterest"] = read_number(fields["RES"]["CumInterest"])
    if names is not None:
        unknown = set(names) - set(facts)
        if unknown:
            raise ValueError(f"unknown event facts {sorted(unknown)}")
        facts = {n: c for n, c in facts.items() if n in names}
    return {f"{P.FACT_PREFIX}{n}": c for n, c in facts.items()}


def parsed_current_records(events: DataFrame, blocks=None, facts=None, parse=parse_current_records) -> DataFrame:
    """Current records (or those that ``parse`` takes) with their parsed ``event``, ``well_formed`` flag and
    per-event facts.

    By default the whole declared event is parsed with every fact. A job that
    reads only some blocks names them (keys of
    :data:`feedflat.plans.paths.BLOCKS`) together with the facts it uses;
    the parse then builds only those fields, which is most of its cost.
    """
    if blocks is None:
        return parse(events, facts=lambda e: event_facts(e, facts))
    schema = pruned_event_schema(P.BLOCKS[b] for b in blocks)
    return parse(events, facts=lambda e: event_facts(e, facts or ()), schema=schema)


def with_source_system(parsed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Attach the source system of each record's file (its latest landing).

    The landing table has one row per file and is broadcast once its size is
    checked, so the parsed records stay where they are.
    """
    systems = latest_file_landings(feed_files).select("file_name", "src_sys")
    return parsed.join(bounded_broadcast(systems, source=feed_files), "file_name", "left")


def with_allowed_flag(df: DataFrame, allowed: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Flag records whose raw type code is allowed for their source system.

    ``allowed`` has one row per (src_sys, fin_trans_cd); it comes from the code
    table ``codes``, whose size does not grow with the feed, and is broadcast
    once its size is checked (on ``codes`` when given, which bounds it).
    """
    a = allowed.select(
        F.col("src_sys").alias("__a_sys"), F.col("fin_trans_cd").alias("__a_cd"), F.lit(True).alias("__allowed")
    )
    joined = df.join(
        bounded_broadcast(a, source=codes),
        (df["src_sys"] == F.col("__a_sys")) & (P.TYPE_CODE == F.col("__a_cd")),
        "left",
    )
    return joined.withColumn("allowed", F.coalesce(F.col("__allowed"), F.lit(False))).drop(
        "__a_sys", "__a_cd", "__allowed"
    )


@per_session
def all_rules() -> list:
    return event_rules() + [type_code_rule(), allocation_rule()]


@per_session
def is_emitted() -> Column:
    """Emitted: well-formed, typed, allowed, and passing every rule."""
    return F.col("well_formed") & P.TYPE_CODE.isNotNull() & F.col("allowed") & passes_all(all_rules())


@per_session
def is_skipped() -> Column:
    return F.col("well_formed") & P.TYPE_CODE.isNotNull() & ~F.col("allowed")


@per_session
def is_rejected() -> Column:
    return ~is_emitted() & ~is_skipped()


@per_session
def status_column() -> Column:
    return F.when(is_skipped(), F.lit(SKIPPED)).when(is_emitted(), F.lit(EMITTED)).otherwise(F.lit(REJECTED))


@per_session
def reasons_column() -> Column:
    """Every failed check of a record; only ``malformed`` when it does not parse."""
    return F.when(~F.col("well_formed"), F.array(F.lit(MALFORMED))).otherwise(failed_checks(all_rules()))


# Blocks the status tests read: those of the event rules, the type code (in
# the transaction header) and the fund allocations.
STATUS_BLOCKS = (*EVENT_RULE_BLOCKS, "ALLOCATIONS")


def screened_events(events: DataFrame, feed_files: DataFrame, codes: DataFrame, blocks=None,
                    parse=parse_current_records) -> DataFrame:
    """Current records of the feed, parsed, with source system and the
    ``allowed`` flag; the input of every status test.

    The whole event is parsed by default; a job that needs only the status
    passes :data:`STATUS_BLOCKS`. With ``parse=parse_records`` the records of
    all landings are screened, each as if its landing were the current one.
    """
    facts = None if blocks is None else (*P.DATE_FIELDS, "CumInterest")
    parsed = with_source_system(parsed_current_records(events, blocks, facts, parse), feed_files)
    allowed = lookup_filter(codes, feed_files)
    return with_allowed_flag(parsed, allowed, codes)
