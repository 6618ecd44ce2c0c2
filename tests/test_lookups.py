"""The allow-list join gives the same rows whether or not the allow-list is
broadcast, including null keys and repeated codes."""

from __future__ import annotations

from feedflat.operators.lookups import allowlist_semi_join, bounded_broadcast


def test_bounded_broadcast_marks_only_small_tables(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    assert bounded_broadcast(df, 2) is df
    assert bounded_broadcast(df, 3) is not df
    assert sorted(r.k for r in bounded_broadcast(df, 3).collect()) == ["a", "b", "c"]


def test_bounded_broadcast_counts_the_bounding_source(spark):
    source = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    derived = source.where("k = 'a'")
    assert bounded_broadcast(derived, 2, source=source) is derived
    assert bounded_broadcast(derived, 3, source=source) is not derived


def test_allowlist_semi_join_same_rows_on_both_paths(spark):
    rows = spark.createDataFrame(
        [
            (1, "S1", "PP"),
            (2, "S1", "pp"),
            (3, "S2", "PP"),
            (4, None, "PP"),
            (5, "S1", None),
            (6, "S1", "SYWD"),
            (6, "S1", "SYWD"),
            (7, "S3", "PP"),
        ],
        "id int, src_sys string, type_code string",
    )
    # Repeated and null-system codes: repeats must not multiply rows.
    allowed = spark.createDataFrame(
        [("S1", "PP"), ("S1", "PP"), ("S1", "SYWD"), ("S2", "XX"), (None, "PP")],
        "src_sys string, fin_trans_cd string",
    )
    on = [("src_sys", "src_sys"), ("type_code", "fin_trans_cd")]
    expected = [(1, "S1", "PP"), (6, "S1", "SYWD"), (6, "S1", "SYWD")]
    for bound in (0, 1_000):
        for source in (None, allowed):
            got = sorted(tuple(r) for r in allowlist_semi_join(rows, allowed, on, bound, source).collect())
            assert got == expected
    empty = allowed.limit(0)
    assert allowlist_semi_join(rows, empty, on, 0).count() == 0
    assert allowlist_semi_join(rows, empty, on).count() == 0
