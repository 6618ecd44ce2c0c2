"""Ready-made jobs over a folder of feed tables.

Each job takes a SparkSession and the folder holding the feed's tables
(``commission_events``, ``feed_files``, ``fin_trans_val``, ``trx_overrides``,
each stored as ``<name>.parquet``) and returns a lazy DataFrame. Jobs compose
the library's operators; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflat.functions import codes as C
from feedflat.functions import dates as D
from feedflat.functions.numbers import sign_split_value
from feedflat.operators import lookups
from feedflat.operators.nested import explode_children, one_or_many
from feedflat.operators.quality import required_field_filter as keep_passing
from feedflat.plans import extract as X
from feedflat.plans import paths as P
from feedflat.plans.rules import EVENT_RULE_BLOCKS, event_rules
from feedflat.plans import status as S
from feedflat.plans.status import parsed_current_records, screened_events, with_source_system
from feedflat.operators.ordering import source_order
from feedflat.operators import ranks
from feedflat.plans import batch, corrections, held_back, history, policies, published, statements, totals
from feedflat.session import new_work_dir
from feedflat.sinks import delimited as sinks
from feedflat.sources import batch_files, feed
from feedflat.sources.schema import pruned_event_schema, with_repeats

KEY = ["file_name", "record_no"]


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [feed.read_table(spark, tables_dir, n) for n in names]


# ---------------------------------------------------------------- feed and parse


def current_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest landing of each file, loader repeats removed."""
    (events,) = _tables(spark, tables_dir, "commission_events")
    return feed.current_feed_records(events)


def _parsed(spark: SparkSession, tables_dir: str, blocks=None, facts=None) -> DataFrame:
    """Current records parsed; ``blocks`` and ``facts`` limit the parse to
    what a job reads (see :func:`parsed_current_records`)."""
    (events,) = _tables(spark, tables_dir, "commission_events")
    return parsed_current_records(events, blocks, facts)


def _readable(spark: SparkSession, tables_dir: str, blocks=None, facts=None) -> DataFrame:
    return _parsed(spark, tables_dir, blocks, facts).where("well_formed")


def xml_record_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every current record; expose identity and repeating-group sizes."""
    blocks = ("TRX_NUM", "POL", "TRX", "ALLOCATIONS", "RESULT_HEADERS", "ROLES", "CASH_DETAILS")
    parsed = _parsed(spark, tables_dir, blocks)
    ok = F.col("well_formed")

    def when_ok(c):
        return F.when(ok, c)

    return parsed.select(
        *KEY,
        "well_formed",
        when_ok(P.TRX_NUM).alias("trx_num"),
        when_ok(P.POL["PolicyNumber"]).alias("policy_number"),
        when_ok(P.TYPE_CODE).alias("type_code"),
        when_ok(one_or_many(P.ALLOCATIONS)).cast("int").alias("n_allocations"),
        when_ok(P.n_fund_results_summed()).cast("int").alias("n_fund_results"),
        when_ok(one_or_many(P.ROLES)).cast("int").alias("n_roles"),
        when_ok(one_or_many(P.CASH_DETAILS)).cast("int").alias("n_cash_details"),
    )


# ---------------------------------------------------------------- lookups


def lookup_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed transaction codes of each source system that sends files."""
    codes, files = _tables(spark, tables_dir, "fin_trans_val", "feed_files")
    return lookups.lookup_filter(codes, files)


def allowlist_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose raw type code is allowed for their file's source system."""
    return _allowed_events(spark, tables_dir, ("TRX",)).select(*KEY, "src_sys", "type_code")


def _allowed_events(spark: SparkSession, tables_dir: str, blocks, facts=None) -> DataFrame:
    codes, files = _tables(spark, tables_dir, "fin_trans_val", "feed_files")
    readable = _readable(spark, tables_dir, blocks, facts)
    parsed = with_source_system(readable, files).withColumn("type_code", P.TYPE_CODE)
    allowed = lookups.lookup_filter(codes, files)
    on = [("src_sys", "src_sys"), ("type_code", "fin_trans_cd")]
    return lookups.allowlist_semi_join(parsed, allowed, on, allowed_source=codes)


def allowed_fund_allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each allocation of each allowed record, with its normalized processed
    date and padded fund number."""
    allowed = _allowed_events(spark, tables_dir, ("TRX_NUM", "TRX", "ALLOCATIONS"), ("ProcessedDate",))
    rows = allowed.select(
        *KEY,
        P.TRX_NUM.alias("TRANS_SEQ_NUM"),
        P.TYPE_CODE.alias("TRANS_CD"),
        P.NORMALIZED_DATES["ProcessedDate"].alias("TRANS_PROCESSED_DATE"),
        P.ALLOCATIONS.alias("__allocs"),
    )
    lines = explode_children(rows, F.col("__allocs"), member="__alloc", position="fund_pos")
    return lines.select(
        *KEY,
        "fund_pos",
        "TRANS_SEQ_NUM",
        "TRANS_CD",
        "TRANS_PROCESSED_DATE",
        C.zero_pad(P.allocation_data(F.col("__alloc"))["Fund"]["_code"]).alias("FUND_NUMBER"),
    )


# ---------------------------------------------------------------- validation and status


def _screened(spark: SparkSession, tables_dir: str, blocks=None) -> DataFrame:
    events, files, codes = _tables(spark, tables_dir, "commission_events", "feed_files", "fin_trans_val")
    return screened_events(events, files, codes, blocks)


def event_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every current record: emitted, skipped or rejected."""
    c = _screened(spark, tables_dir, S.STATUS_BLOCKS)
    return c.select(*KEY, F.when(F.col("well_formed"), P.TRX_NUM).alias("trx_num"), S.status_column().alias("status"))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected record with all of its causes."""
    c = _screened(spark, tables_dir, S.STATUS_BLOCKS)
    return c.where(S.is_rejected()).select(
        *KEY, F.when(F.col("well_formed"), P.TRX_NUM).alias("trx_num"), S.reasons_column().alias("reasons")
    )


def required_field_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed records passing every validation rule, whatever their type code."""
    facts = (*P.DATE_FIELDS, "CumInterest")
    readable = _readable(spark, tables_dir, EVENT_RULE_BLOCKS, facts)
    return keep_passing(readable, event_rules()).select(*KEY, P.TRX_NUM.alias("trx_num"))


def _emitted(spark: SparkSession, tables_dir: str, *blocks: str) -> DataFrame:
    """Emitted records, parsed as far as the status and the named blocks need."""
    return _screened(spark, tables_dir, (*S.STATUS_BLOCKS, *blocks)).where(S.is_emitted())


# ---------------------------------------------------------------- extract parts


def _event_part(spark: SparkSession, tables_dir: str, columns: dict, *blocks: str) -> DataFrame:
    return X.event_level(_emitted(spark, tables_dir, *blocks), columns)


def extract_event_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _event_part(spark, tables_dir, X.identity_columns(), "TCASH", "TDISB")


def extract_event_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _event_part(spark, tables_dir, X.date_columns())


def extract_policy_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _event_part(spark, tables_dir, X.code_columns(), "DISB", "ROLES")


def extract_amount_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _event_part(spark, tables_dir, X.amount_columns(), "DISB", "PAY", "RESULT_HEADERS")


def extract_fund_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = X.event_level(_emitted(spark, tables_dir, "RESULT_HEADERS"), {}, keep_groups=True)
    return X.explode_fund_lines(events, [])


def positional_fund_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_fund_lines(spark, tables_dir).select(
        *KEY, "fund_pos", "FUND_TYP_CD", "FUND_TYP_CD_DESC", "FUND_GAIN", "FUND_LOSS", "FUND_ADMIN_FEE"
    )


def keyed_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emitted events named by a correction, with the five corrected columns."""
    (overrides,) = _tables(spark, tables_dir, "trx_overrides")
    cols = {"TRANS_SEQ_NUM": P.TRX_NUM}
    ident, dates = X.identity_columns(), X.date_columns()
    for name in X.OVERRIDE_COLUMNS:
        cols[name] = ident[name] if name in ident else dates[name]
    events = X.event_level(_emitted(spark, tables_dir), cols)
    winners = X.winning_overrides(overrides)
    named = events.join(winners.select(F.col("trans_seq_num").alias("TRANS_SEQ_NUM")), "TRANS_SEQ_NUM", "left_semi")
    fixed = lookups.keyed_overrides(named, winners, "TRANS_SEQ_NUM", "trans_seq_num", X.OVERRIDE_COLUMNS)
    return fixed.select(*KEY, "TRANS_SEQ_NUM", *X.OVERRIDE_COLUMNS)


def transaction_fund_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 143-column extract of every emitted event and fund allocation,
    corrections applied."""
    (overrides,) = _tables(spark, tables_dir, "trx_overrides")
    return X.transaction_fund_extract(_screened(spark, tables_dir).where(S.is_emitted()), overrides)


# ---------------------------------------------------------------- per-element views


def normalize_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every present date element with its raw text and normalized value."""
    readable = _readable(spark, tables_dir, ("TRX", "POL", "COVERS"), tuple(P.DATE_FIELDS))
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("element"), c.alias("raw"), P.NORMALIZED_DATES[name].alias("normalized"))
            for name, c in P.DATE_FIELDS.items()
        ]
    )
    rows = readable.select(*KEY, F.explode(entries).alias("d")).where(F.col("d.raw").isNotNull())
    return rows.select(*KEY, "d.element", "d.raw", "d.normalized")


def reversal_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    readable = _readable(spark, tables_dir, ("TRX",), ("ReversalDate",))
    raw = P.TRX["ReversalDate"]
    rows = readable.where(raw.isNotNull()).select(
        *KEY, raw.alias("raw"), P.NORMALIZED_DATES["ReversalDate"].alias("normalized")
    )
    flags = X.reversal_columns(F.col("raw"), F.col("normalized"))
    return rows.select(*KEY, "raw", *[c.alias(n) for n, c in flags.items()])


def reclassify_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    readable = _readable(spark, tables_dir, ("TRX", "TCASH", "POL", "TDISB")).where(P.TYPE_CODE.isNotNull())
    ident = X.identity_columns()
    return readable.select(
        *KEY, P.TYPE_CODE.alias("raw_code"), ident["TRANS_CD"].alias("TRANS_CD"), ident["TRANS_CD_DESC"].alias("TRANS_CD_DESC")
    )


def zero_pad_fund_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    readable = _readable(spark, tables_dir, ("ALLOCATIONS",)).select(*KEY, P.ALLOCATIONS.alias("__allocs"))
    lines = explode_children(readable, F.col("__allocs"), member="__alloc", position="fund_pos")
    raw = P.allocation_data(F.col("__alloc"))["Fund"]["_code"]
    return lines.select(*KEY, "fund_pos", raw.alias("raw_code"), C.zero_pad(raw).alias("FUND_NUMBER"))


def explode_fund_allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    readable = _readable(spark, tables_dir, ("TRX_NUM", "POL", "ALLOCATIONS")).select(
        *KEY, P.TRX_NUM.alias("trx_num"), P.POL["PolicyNumber"].alias("policy_number"), P.ALLOCATIONS.alias("__allocs")
    )
    lines = explode_children(readable, F.col("__allocs"), member="__alloc", position="fund_pos")
    data = P.allocation_data(F.col("__alloc"))
    return lines.select(
        *KEY,
        "fund_pos",
        "trx_num",
        "policy_number",
        data["Fund"]["_code"].alias("fund_code"),
        C.text_of(data["Fund"]).alias("fund_name"),
        data["Amount"].alias("amount"),
    )


def sign_split_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    readable = _readable(spark, tables_dir, ("RES",), ("CumInterest",))
    raw = P.RES["CumInterest"]
    rows = readable.where(raw.isNotNull()).select(*KEY, raw.alias("raw"), P.CUM_INTEREST_VALUE.alias("value"))
    loss, profit = sign_split_value(F.col("value"))
    return rows.select(
        *KEY,
        "raw",
        F.col("value").isNotNull().alias("readable"),
        loss.alias("CNCL_FREE_LOOK_INVST_LOSS"),
        profit.alias("INVST_PROFIT"),
    )


def owner_residence_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    readable = _readable(spark, tables_dir, ("ROLES",))
    st, desc = X.owner_residence()
    return readable.select(*KEY, st.alias("RESDNT_ST"), desc.alias("RESDNT_ST_DESC"))


def first_cash_commission(spark: SparkSession, tables_dir: str) -> DataFrame:
    readable = _readable(spark, tables_dir, ("CASH_DETAILS",))
    return readable.select(
        *KEY,
        one_or_many(P.CASH_DETAILS).cast("int").alias("n_cash_details"),
        P.CASH["CommissionWithheld"].alias("commission_withheld"),
    )


def coded_element_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and description of every occurrence of the event's coded elements."""
    (events,) = _tables(spark, tables_dir, "commission_events")
    blocks = pruned_event_schema(P.BLOCKS[b] for b in ("POL", "PRM", "TRX", "RES"))
    readable = feed.parse_current_records(events, schema=with_repeats(blocks, P.CODED_FIELDS)).where("well_formed")
    entries = F.array(
        *[F.struct(F.lit(name).alias("element"), c.alias("coded")) for name, c in P.CODED_FIELDS.items()]
    )
    groups = readable.select(*KEY, F.explode(entries).alias("e")).select(*KEY, "e.element", "e.coded")
    rows = explode_children(groups, F.col("coded"), member="member", position="occurrence")
    return rows.select(
        *KEY,
        "element",
        "occurrence",
        C.code_of(F.col("member")).alias("code"),
        C.description_of(F.col("member")).alias("description"),
    )


# ---------------------------------------------------------------- batches, order and sinks


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    (events,) = _tables(spark, tables_dir, "commission_events")
    return feed.current_feed_records(events).select("file_name", "record_no")


def batch_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every batch date, the landed files whose names select them."""
    (files,) = _tables(spark, tables_dir, "feed_files")
    return batch_files.batch_file_scan(files, _current(spark, tables_dir))


def unmatched_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files no batch will pick up because their names break the rule."""
    (files,) = _tables(spark, tables_dir, "feed_files")
    return batch_files.unmatched_landing_files(files, _current(spark, tables_dir))


def source_ordered_fund_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows in document order, then allocation order, numbered from 1."""
    extract = transaction_fund_extract(spark, tables_dir).select(*KEY, "fund_pos", "TRANS_SEQ_NUM", "FUND_NUMBER")
    ordered = source_order(extract, [*KEY, "fund_pos"])
    return ordered.select("row_num", *KEY, "fund_pos", "TRANS_SEQ_NUM", "FUND_NUMBER")


def delimited_sink(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the fund lines as pipe-delimited files and return their data lines."""
    lines = extract_fund_lines(spark, tables_dir)
    path = output_dir or new_work_dir(spark, "fund-lines")
    sinks.delimited_sink(lines, path)
    return sinks.read_delimited_lines(spark, path)


def commission_extract_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job's rows: the extract of every file a batch selects, tagged
    with its batch date and source system."""
    (files,) = _tables(spark, tables_dir, "feed_files")
    selected = batch_files.batch_file_scan(files, _current(spark, tables_dir))
    return batch.batch_extract(transaction_fund_extract(spark, tables_dir), selected)


def _stored_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All current records with their status, parsed once and kept in the shared folder.

    Emitted records keep their parsed event and facts, rejected ones their reasons.
    """
    screened = _screened(spark, tables_dir).withColumn("status", S.status_column())
    emitted, rejected = F.col("status") == S.EMITTED, F.col("status") == S.REJECTED
    facts = [c for c in screened.columns if c.startswith(P.FACT_PREFIX)]
    path = new_work_dir(spark, "screened")
    screened.select(
        *KEY, "landed_at", "status", F.when(F.col("well_formed"), P.TRX_NUM).alias("trx_num"),
        F.when(rejected, S.reasons_column()).alias("reasons"), F.when(emitted, F.col("event")).alias("event"), *facts,
    ).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def batch_output_sink(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Publish every batch under ``output_root`` and list what was published.

    The batches' rejected records go to a table beside it, in the folder
    ``<output_root>-rejects``, one sub-folder for each run.
    """
    files, overrides = _tables(spark, tables_dir, "feed_files", "trx_overrides")
    selected = batch_files.batch_file_scan(files, _current(spark, tables_dir))
    screened = _stored_statuses(spark, tables_dir)
    root = output_root or new_work_dir(spark, "published")
    rejects = screened.where(F.col("status") == S.REJECTED).select(*KEY, "trx_num", "reasons")
    batch.store_rejects(batch.batch_extract(rejects, selected), root)
    extract = X.transaction_fund_extract(screened.where(F.col("status") == S.EMITTED), overrides)
    batches = selected.where(F.col("src_sys").isNotNull()).select("batch_date", "src_sys")
    return batch.publish_batches(spark, batch.batch_extract(extract, selected), batches, root)


def late_processed_events(spark: SparkSession, tables_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per published batch: emitted events, those processed more than
    ``late_after_days`` days before the batch date, and the largest lag.

    Late rows are events a file delivers long after they were processed; a
    batch with many of them points at a delayed feed. Events with the no-date
    sentinel are not counted as late. Aggregated per batch with map-side
    partial counts, so a batch holding a large share of the events costs no
    more than the others.
    """
    (files,) = _tables(spark, tables_dir, "feed_files")
    selected = batch_files.batch_file_scan(files, _current(spark, tables_dir))
    batches = selected.where(F.col("src_sys").isNotNull()).select("file_name", "batch_date", "src_sys")
    processed = F.try_to_date(P.NORMALIZED_DATES["ProcessedDate"], "yyyyMMdd")
    events = _emitted(spark, tables_dir).select("file_name", processed.alias("processed"))
    tagged = events.join(batches, "file_name")
    lag = F.datediff(F.try_to_date(F.col("batch_date"), "yyyyMMdd"), F.col("processed"))
    return tagged.groupBy("batch_date", "src_sys").agg(
        F.count(F.lit(1)).alias("emitted_events"),
        F.count(F.when(lag > late_after_days, 1)).alias("late_events"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def held_back_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and money that were delivered but are in no batch, by source system and
    cause, so that the costliest cause can be mended first."""
    files, codes = _tables(spark, tables_dir, "feed_files", "fin_trans_val")
    return held_back.held_back_events(_screened(spark, tables_dir, S.STATUS_BLOCKS), files, codes)


# ---------------------------------------------------------------- corrections and history


def landing_correction_feed(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """What consumers who loaded a file's earlier landing take back and add after it landed again.

    The full rows go to a table in ``output_dir``; returned are their numbers
    for each file, later landing and transaction.
    """
    events, files, codes, overrides = _tables(
        spark, tables_dir, "commission_events", "feed_files", "fin_trans_val", "trx_overrides")
    selected = batch_files.batch_file_scan(files, _current(spark, tables_dir)).where(F.col("src_sys").isNotNull())
    landings = corrections.followed_landings(events, selected)
    relanded = events.join(landings.select("file_name", "landed_at"), ["file_name", "landed_at"], "left_semi")
    screened = screened_events(relanded, files, codes, parse=feed.parse_records)
    extract = X.transaction_fund_extract(screened.where(S.is_emitted()), overrides, keep=["landed_at"])
    path = output_dir or new_work_dir(spark, "landing-corrections")
    corrections.row_changes(extract, landings).write.parquet(path)
    summary = corrections.change_summary(spark.read.parquet(path))
    names = selected.select("file_name", batch.output_name(F.col("src_sys"), F.col("batch_date")).alias("output_name"))
    return summary.join(names, "file_name").select(
        "file_name", "landed_at", "TRANS_SEQ_NUM", "output_name", "rows_taken_back", "rows_added")


def transaction_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of every emitted transaction, with its period and what changed.

    The history table in ``output_dir`` also holds each version's content.
    """
    path = output_dir or new_work_dir(spark, "transaction-history")
    emitted = _screened(spark, tables_dir).where(S.is_emitted())
    history.versions(history.transaction_contents(emitted)).write.parquet(path)
    return spark.read.parquet(path).drop("content")


# ---------------------------------------------------------------- totals, policies and the typed load


def batch_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control totals of every published batch by transaction type and reversal flag,
    to balance the extract against the ledger."""
    (files,) = _tables(spark, tables_dir, "feed_files")
    selected = batch_files.batch_file_scan(files, _current(spark, tables_dir))
    return totals.control_totals(_emitted(spark, tables_dir, "TCASH", "TDISB"), selected)


def policy_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each policy, from its latest emitted transaction, corrections applied."""
    (overrides,) = _tables(spark, tables_dir, "trx_overrides")
    return policies.policy_master(_emitted(spark, tables_dir, "ROLES", "TCASH", "TDISB", "DISB"), overrides)


def policy_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement of every policy: its transactions in order, each once, with what was withheld so far that year."""
    path = new_work_dir(spark, "statement-lines")
    statements.statement_lines(_emitted(spark, tables_dir, "TCASH", "TDISB")).write.parquet(path)
    return statements.policy_statement(spark.read.parquet(path))


def fund_money_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money allocated to every fund by month and transaction type, with gains and fees, for fund accounting."""
    return statements.fund_money_by_month(_emitted(spark, tables_dir, "TCASH", "TDISB", "RESULT_HEADERS"))


def policy_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and extract rows of every policy, with their shares and ranks."""
    readable = _screened(spark, tables_dir, S.STATUS_BLOCKS).where("well_formed")
    rows = F.when(S.is_emitted(), one_or_many(P.ALLOCATIONS)).otherwise(0)
    per_policy = readable.groupBy(F.coalesce(P.POL["PolicyNumber"], F.lit("")).alias("policy_number")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(rows).cast("bigint").alias("extract_rows"))
    path = new_work_dir(spark, "policy-sizes")
    per_policy.write.parquet(path)
    ranked = ranks.with_share_and_rank(spark.read.parquet(path), "events", "event_share", "events_rank")
    ranked = ranks.with_share_and_rank(ranked, "extract_rows", "row_share", "rows_rank")
    return ranked.select("policy_number", "events", "extract_rows", "event_share", "row_share", "events_rank", "rows_rank")


def published_extract_load(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Publish every batch, and load the published files into typed tables
    beside them (see :func:`feedflat.plans.published.load`)."""
    root = output_root or new_work_dir(spark, "published")
    batch_output_sink(spark, tables_dir, root)
    return published.load(spark, root)
