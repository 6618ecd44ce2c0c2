"""Text helpers shared by the scalar functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() treats as white space: the ASCII set plus
# the Unicode separators, so that "stripped" means the same on both sides.
_WS = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode separators included."""
    return F.regexp_replace(col, f"^{_WS}+|{_WS}+$", "")


def optional_field(col: Column, default: str = "") -> Column:
    """The value at a nested path, or ``default`` when any step of the path is
    absent (struct access already yields null for a missing step)."""
    return F.coalesce(col, F.lit(default))


def blank_if_null(col: Column) -> Column:
    """Absent values print as empty text."""
    return optional_field(col, "")
