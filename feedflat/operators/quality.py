"""Record validation: declarative rules, the passing rows and the rejects.

A rule is a (reason, failing-condition) pair of Column expressions evaluated on
one row. All rules of a row are evaluated together into a sorted array of
reasons, so a reject report lists every cause, and the filter and the report
are complements of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def failed_checks(rules: Sequence[Rule]) -> Column:
    """Sorted, distinct reasons of the rules that fail on the row."""
    flagged = [F.when(F.coalesce(bad, F.lit(False)), F.lit(reason)) for reason, bad in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))


def passes_all(rules: Sequence[Rule]) -> Column:
    """True when no rule fails. A plain conjunction, much cheaper than building
    the reasons array, so filters use it."""
    ok = F.lit(True)
    for _, bad in rules:
        ok = ok & ~F.coalesce(bad, F.lit(False))
    return ok


def required_field_filter(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows on which every rule passes."""
    return df.where(passes_all(rules))
