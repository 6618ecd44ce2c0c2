"""Property tests: the date and number expressions against plain Python."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedflat.functions.dates import normalize_date
from feedflat.functions.numbers import sign_split
from tests import brute as B

_digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
_date_like = st.one_of(
    st.builds(lambda y, m, d: f"{y}{m}{d}", _digits, _digits, _digits),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", _digits, _digits, _digits),
    st.builds(lambda y, m, d, t: f"{y}-{m}-{d}{t}", _digits, _digits, _digits,
              st.sampled_from(["", "T1:2:3", "T23:59:59.123456", "T00:00:00Z", "T10:00:00+0530", "T10:00:00-05:00",
                               "T10:00:00.1234567", " 10:00:00", "T24:00:00"])),
    st.text(alphabet="0123456789-/T:.+Z ", max_size=28),
)


def _spark_dates(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(normalize_date(F.col("v"))).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(_date_like, min_size=50, max_size=200))
def test_normalize_date_matches_python(spark, values):
    assert _spark_dates(spark, values) == [B.normalize_date(v) for v in values]


_numbers = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True, width=64).map(repr),
    st.decimals(allow_nan=False, allow_infinity=False, places=2).map(str),
    st.sampled_from([" 1e3 ", "-0.00", "abc", "", "1_000", ".5", "5.", "+7", "NaN", "-Infinity"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(_numbers, min_size=50, max_size=200))
def test_sign_split_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    loss, profit = sign_split(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(loss, profit).collect()]
    assert [(v, g) for v, g in zip(values, got)] == [(v, B.sign_split(v)) for v in values]


def test_doubles_print_with_the_fewest_digits(spark):
    values = [5e-324, 1.6e-322, 6.3e-322, 1.2384535066557827e17, 2e-323, 1e22]
    rows = spark.createDataFrame([(repr(v),) for v in values], "v string").select(sign_split(F.col("v"))[1])
    assert sorted(r[0] for r in rows.collect()) == sorted(map(repr, values))
