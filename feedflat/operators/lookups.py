"""Reference-table operators: allow-lists and keyed corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest allow-list, in rows, that is shipped whole to every task. A row is
# two short codes, so this bound keeps the broadcast table to a few tens of MB.
BROADCAST_MAX_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, source: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of ``source`` when given:
    a table ``df`` is derived from by filters, semi joins, projections and
    de-duplication only, so that it has no more rows than ``source``.
    Counting a plain table scan is cheaper than running ``df``'s own plan.
    A larger table is returned unmarked, so Spark plans a shuffled join for
    it (or still broadcasts it when adaptive execution measures it small).
    """
    counted = df if source is None else source
    small = counted.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def lookup_filter(codes: DataFrame, systems: DataFrame) -> DataFrame:
    """Distinct (src_sys, fin_trans_cd) pairs of the code table for the source
    systems that send files.

    Comparison is exact: no trimming or case folding on either side, and code
    rows with a null system belong to no system. ``systems`` holds a
    ``src_sys`` column (for instance the feed's file landings).
    """
    senders = systems.where(F.col("src_sys").isNotNull()).select("src_sys").distinct()
    return (
        codes.where(F.col("src_sys").isNotNull())
        .select("src_sys", "fin_trans_cd")
        .join(senders, "src_sys", "left_semi")
        .distinct()
    )


def allowlist_semi_join(
    df: DataFrame,
    allowed: DataFrame,
    on: Sequence[tuple[str, str]],
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    allowed_source: DataFrame | None = None,
) -> DataFrame:
    """Keep the rows of ``df`` whose key equals a row of ``allowed``.

    ``on`` pairs a column of ``df`` with a column of ``allowed``. A semi join
    never multiplies rows, so repeated allowed codes are harmless; an empty
    allow-list keeps nothing. The allow-list comes from a reference table
    whose size does not grow with the feed; it is broadcast after its size is
    checked (:func:`bounded_broadcast`, counting ``allowed_source`` when given).
    """
    right = allowed.select(*[F.col(r).alias(f"__k{i}") for i, (_, r) in enumerate(on)])
    cond = None
    for i, (left, _) in enumerate(on):
        c = df[left] == F.col(f"__k{i}")
        cond = c if cond is None else cond & c
    return df.join(bounded_broadcast(right, max_broadcast_rows, allowed_source), cond, "left_semi")


def latest_override(overrides: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One override row per key: the greatest ``order`` tuple wins and older
    rows are ignored entirely."""
    value_cols = [c for c in overrides.columns if c != key]
    ordering = F.struct(*[F.col(c) for c in order])
    return overrides.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), ordering).alias("__win")
    ).select(key, "__win.*")


def keyed_overrides(
    df: DataFrame,
    overrides: DataFrame,
    df_key: str,
    override_key: str,
    columns: dict[str, str],
) -> DataFrame:
    """Overwrite chosen columns of ``df`` for the keys that ``overrides`` names.

    ``overrides`` holds one row per key (see :func:`latest_override`);
    ``columns`` maps a column of ``df`` to the override column that replaces
    it. A non-null override replaces the value (empty text blanks it); null
    keeps it. The override table is joined on its key only; Spark broadcasts it
    when its measured size allows.
    """
    o = overrides.select(
        F.col(override_key).alias("__okey"),
        *[F.col(src).alias(f"__o_{dst}") for dst, src in columns.items()],
    )
    joined = df.join(o, df[df_key] == o["__okey"], "left")
    for dst in columns:
        joined = joined.withColumn(dst, F.coalesce(F.col(f"__o_{dst}"), F.col(dst)))
    return joined.drop("__okey", *[f"__o_{dst}" for dst in columns])


# Allowed codes of each source system that sends files; exact comparison.
LOOKUP_FILTER_SQL = """
SELECT DISTINCT v.src_sys, v.fin_trans_cd
FROM fin_trans_val v
WHERE v.src_sys IN (SELECT src_sys FROM feed_files WHERE src_sys IS NOT NULL)
"""
