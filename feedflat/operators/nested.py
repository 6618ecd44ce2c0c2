"""Generic operators on nested rows: repeating groups, projections, explode.

Scalar helpers take and return Columns; the rest take and return DataFrames so
they compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_or_many(group: Column) -> Column:
    """Number of members of a repeating group read as an array (a lone
    occurrence counts 1, an absent group 0)."""
    return F.coalesce(F.array_size(group), F.lit(0))


def only_member(group: Column) -> Column:
    """The member of a group that occurs exactly once; null when it is absent
    or repeats."""
    return F.when(F.array_size(group) == 1, F.get(group, 0))


def first_element(group: Column) -> Column:
    """The first member in document order; later members are never tried."""
    return F.get(group, 0)


def first_matching(group: Column, predicate: Callable[[Column], Column]) -> Column:
    """The first member for which ``predicate`` is true (null when none is)."""
    return F.get(F.filter(group, lambda m: F.coalesce(predicate(m), F.lit(False))), 0)


def members_below(containers: Column, child: str) -> Column:
    """The members of the group ``child`` of every container, in document
    order, as one group."""
    groups = F.transform(containers, lambda c: c[child])
    return F.flatten(F.filter(groups, lambda g: g.isNotNull()))


def placeholder_columns(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Append constant text columns that fill a target layout."""
    return df.select("*", *[F.lit(v).alias(name) for name, v in values.items()])


def explode_children(df: DataFrame, group: Column, member: str = "member", position: str = "pos") -> DataFrame:
    """One row per member of ``group`` with its 1-based position; the parent's
    columns are copied onto each row. A parent without members yields nothing."""
    exploded = df.select("*", F.posexplode(group).alias("__pos", member))
    return exploded.withColumn(position, (F.col("__pos") + 1).cast("int")).drop("__pos")


def positional_member(group: Column, position: Column, guard: Column | None = None) -> Column:
    """Member ``position`` (1-based) of another group of the same row: pairing
    by position, never by value. Missing members and a false ``guard`` give null."""
    member = F.get(group, position - 1)
    if guard is None:
        return member
    return F.when(guard, member)
