"""Reading a number from text and printing it the way the published file does.

The published extract prints interest amounts as the shortest text that reads
back as the same double, with at least one fractional digit and plain notation
below 1e16 (``-12.50`` prints ``-12.5``, ``1e3`` prints ``1000.0``). The JVM's
own double-to-text conversion gives the same digits in scientific notation
outside 1e-3..1e7, so the digits are reused and only the layout is rewritten.
Where the exponent is printed, some Java versions add needless digits; there, the
fewest digits are searched for that read back as the same double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflat.functions.expr import let
from feedflat.functions.text import strip_ws

# Decimal or exponent numbers, or NaN / infinity in any case, after stripping.
NUMBER_TEXT = r"^[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))$"

# Scientific layout produced by the JVM: mantissa digits and a decimal exponent.
_JVM_SCI = r"^(-?)(\d)\.(\d+)[eE]\+?(-?\d+)$"


def read_number(col: Column) -> Column:
    """The double written in ``col`` (white space around it ignored), or null."""
    return let(strip_ws(col), lambda s: F.when(s.rlike(NUMBER_TEXT), s.try_cast("double")))


def _plain_digits(sign: Column, lead: Column, frac: Column, exp: Column) -> Column:
    """Plain notation of ``sign lead.frac × 10^exp`` for -5 < exp < 16."""
    digits = F.concat(lead, F.regexp_replace(frac, "0+$", ""))
    n_digits = F.length(digits)
    point = exp + 1  # digits left of the decimal point
    whole = point >= n_digits
    int_part = F.when(whole, F.rpad(digits, point, F.lit("0"))).otherwise(F.substring(digits, F.lit(1), point))
    frac_part = F.when(whole, F.lit("0")).otherwise(F.substring(digits, point + 1, F.lit(400)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    big = F.concat(int_part, F.lit("."), frac_part)
    return F.concat(sign, F.when(exp < 0, small).otherwise(big))


def _at_least_two_digits(s: Column) -> Column:
    return F.lpad(s, F.greatest(F.length(s), F.lit(2)), F.lit("0"))


def python_float_text(x: Column) -> Column:
    """Text of a double as Python's ``repr`` prints it (``nan``, ``inf``,
    ``1000.0``, ``1e-05``, ``1.5e+16``)."""
    return let(x, _float_text)


def _float_text(x: Column) -> Column:
    return let(x.cast("string"), lambda s: _float_text_of(x, s))


def _shortest(x: Column, s: Column) -> Column:
    """The JVM's text ``s`` of ``x`` with 1 to 3 or 15 to 17 digits, if they suffice."""
    rounded = [F.replace(F.format_string("%.0e", x), F.lit("e"), F.lit(".0e")),
               *[F.format_string(f"%.{digits - 1}e", x) for digits in (2, 3, 15, 16, 17)]]
    return F.coalesce(*[let(t, lambda t: F.when(t.try_cast("double") == x, t)) for t in rounded], s)


def _exponent_text(s: Column) -> Column:
    """Scientific notation with a signed exponent of at least two digits."""
    frac = F.regexp_replace(F.regexp_extract(s, _JVM_SCI, 3), "0+$", "")
    exp = F.regexp_extract(s, _JVM_SCI, 4).try_cast("int")
    return F.concat(
        F.regexp_extract(s, _JVM_SCI, 1),
        F.regexp_extract(s, _JVM_SCI, 2),
        F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)),
        F.when(exp < 0, F.lit("e-")).otherwise(F.lit("e+")),
        _at_least_two_digits(F.abs(exp).cast("string")),
    )


def _float_text_of(x: Column, s: Column) -> Column:
    sign = F.regexp_extract(s, _JVM_SCI, 1)
    lead = F.regexp_extract(s, _JVM_SCI, 2)
    frac = F.regexp_extract(s, _JVM_SCI, 3)
    exp = F.regexp_extract(s, _JVM_SCI, 4).try_cast("int")
    return (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(~s.rlike(_JVM_SCI), s)
        .when((exp >= 16) | (exp < -4), let(_shortest(x, s), _exponent_text))
        .otherwise(_plain_digits(sign, lead, frac, exp))
    )


def sign_split(col: Column) -> tuple[Column, Column]:
    """(loss, profit) texts of the number written in ``col``.

    A negative number goes to the loss side, zero or above (``-0.0`` too) to
    the profit side, and the other side is empty; NaN leaves both empty;
    unreadable text gives null on both sides.
    """
    return sign_split_value(read_number(col))


def sign_split_value(x: Column) -> tuple[Column, Column]:
    """:func:`sign_split` of an already parsed double (null when unreadable)."""

    def side(negative_side: bool):
        def pick(v: Column) -> Column:
            text = python_float_text(v)
            on_side = (v < 0) if negative_side else ~(v < 0)
            return (
                F.when(v.isNull(), F.lit(None).cast("string"))
                .when(F.isnan(v), F.lit(""))
                .when(on_side, text)
                .otherwise(F.lit(""))
            )

        return let(x, pick)

    return side(True), side(False)
