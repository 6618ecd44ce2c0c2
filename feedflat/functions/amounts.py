"""Exact amounts from the feed's texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflat.functions.expr import let

AMOUNT_TYPE = "decimal(24,6)"
TOTAL_TYPE = "decimal(38,6)"
# A sign, up to 18 digits, and up to 6 more behind a point.
AMOUNT_TEXT = r"^[+-]?[0-9]{1,18}(?:\.[0-9]{1,6})?\z"
_BLANKS = " \t\r\n"


def _bare(text: Column) -> Column:
    return F.btrim(text, F.lit(_BLANKS))


def exact_amount(text: Column) -> Column:
    """The number written in ``text``, exactly; null when it can't be read."""
    return let(_bare(text), lambda t: F.when(t.rlike(AMOUNT_TEXT), t.try_cast(AMOUNT_TYPE)))


def is_unreadable_amount(text: Column) -> Column:
    """Whether the text says something that isn't an amount."""
    return let(_bare(text), lambda t: (t != "") & ~t.rlike(AMOUNT_TEXT))


def total(amount: Column) -> Column:
    """The exact sum over a group; 0 for a sum of nothing."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
