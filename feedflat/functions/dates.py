"""Date normalization for the feed's many date spellings.

The feed writes dates in several layouts. The extract keeps the date *as
written* (no time-zone shift, time and offset discarded) and prints it as
``yyyyMMdd``. Everything here is a native Column expression, so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflat.functions.expr import let

# Text starting with this prefix means "no date" and prints as SENTINEL_OUT.
SENTINEL_PREFIX = "1900"
SENTINEL_OUT = "00000000"

# Accepted layouts. Month and day may be unpadded; in the compact layout the
# month takes two digits when it can (2023122 is 2 December).
COMPACT = r"^(\d{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12]\d|0[1-9]|[1-9])$"
SLASHED = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$"
ISO = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:T(?:2[0-3]|[01]?\d):[0-5]?\d:[0-5]?\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:2[0-3]|[01]\d):?[0-5]\d)?)?$"
)
# Two-digit years below the pivot are 20xx, the rest 19xx.
TWO_DIGIT_YEAR_PIVOT = 69
# A value of exactly this length loses its last character before parsing
# (a seventh fraction digit).
TRIMMED_LENGTH = 27


# All layouts in one pattern, so one match finds year, month and day; any
# other text matches the last alternative and yields empty groups.
_ANY_LAYOUT = (
    "(?s)^(?:" + "|".join(p.strip("^$") for p in (COMPACT, SLASHED, ISO)) + r")\z|^.*\z"
)
# Groups: compact 1-3 (y, m, d), slashed 4-6 (m, d, y), iso 7-9 (y, m, d).
_YMD = "$1$6$7-$2$4$8-$3$5$9"
# Drops the last character of a value of exactly TRIMMED_LENGTH characters.
_TRIM_LONG = r"(?s)^(.{%d}).\z" % (TRIMMED_LENGTH - 1)


def _full_year(year_text: Column) -> Column:
    y = year_text.try_cast("int")
    pivoted = y + F.when(y < TWO_DIGIT_YEAR_PIVOT, F.lit(2000)).otherwise(F.lit(1900))
    return F.when(F.length(year_text) == 2, pivoted).otherwise(y)


def parse_written_date(col: Column) -> Column:
    """The calendar date written in ``col``, or null when no layout reads it.

    Sentinel handling is left to :func:`normalize_date`.
    """
    ymd = F.regexp_replace(F.regexp_replace(col, _TRIM_LONG, "$1"), _ANY_LAYOUT, _YMD)

    def from_parts(parts: Column) -> Column:
        return let(
            _full_year(F.substring_index(parts, "-", 1)),
            lambda year: F.when(
                year >= 1,
                F.try_to_date(
                    F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), F.substring_index(parts, "-", -2)),
                    "yyyy-M-d",
                ),
            ),
        )

    return let(ymd, from_parts)


def normalize_date(col: Column) -> Column:
    """``yyyyMMdd`` text of the date as written; ``00000000`` for the sentinel;
    null when the text cannot be read as a date."""
    return let(
        col,
        lambda raw: F.coalesce(sentinel_date(raw), F.date_format(parse_written_date(raw), "yyyyMMdd")),
    )


def sentinel_date(col: Column) -> Column:
    """``00000000`` when the text starts with the sentinel prefix, else null."""
    return F.when(col.startswith(SENTINEL_PREFIX), F.lit(SENTINEL_OUT))


REVERSAL_NO = "No, It is not a reversal"
REVERSAL_YES = "Yes, It is a Reversal"


def reversal_indicator(raw: Column, normalized: Column) -> Column:
    """``N`` for the sentinel or an unreadable date, else ``R``; judged on the raw text."""
    return F.when(raw.startswith(SENTINEL_PREFIX) | normalized.isNull(), F.lit("N")).otherwise(F.lit("R"))


def reversal_code(normalized: Column) -> Column:
    """The same test applied a second time to the normalized text, so a written
    ``01/01/1900`` is ``N`` here although its indicator is ``R``."""
    return F.when(
        normalized.isNull() | (normalized == SENTINEL_OUT) | normalized.startswith(SENTINEL_PREFIX),
        F.lit("N"),
    ).otherwise(F.lit("R"))


def reversal_description(indicator: Column) -> Column:
    return F.when(indicator == "N", F.lit(REVERSAL_NO)).otherwise(F.lit(REVERSAL_YES))


def period_prefix(normalized: Column, n: int = 4) -> Column:
    """First ``n`` characters of a normalized date (the year)."""
    return F.substring(normalized, 1, n)
