"""Global numbering, first row per key, duplicate audits and pivots."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteatlas.operators.tables import dedupe_keep_first, duplicate_keys, pivot_wide, sequential_id


@settings(max_examples=6, deadline=None)
@given(
    keys=st.lists(st.one_of(st.none(), st.integers(0, 5)), min_size=0, max_size=40),
    parts=st.integers(1, 7),
)
def test_sequential_ids_are_1_to_n_in_order_under_any_split(spark, keys, parts):
    rows = [(k, i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k int, row_id long").repartition(parts)
    out = sequential_id(df, [F.col("k").asc_nulls_last(), F.col("row_id").asc()], "seq", num_partitions=parts).collect()
    got = sorted((r.seq, r.k, r.row_id) for r in out)
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[1], g[2]) for g in got] == want


def test_sequential_ids_split_one_hot_key(spark):
    df = spark.createDataFrame([("same",)] * 500 + [("other",)] * 3, "id string")
    out = sequential_id(df, [F.col("id").asc()], "seq", num_partitions=4)
    rows = out.collect()
    assert sorted(r.seq for r in rows) == list(range(1, 504))
    assert {r.id for r in rows if r.seq <= 3} == {"other"}


def test_dedupe_keeps_lowest_order_and_groups_nulls(spark):
    df = spark.createDataFrame(
        [(3, "A", "x", "c"), (1, "A", "x", "a"), (2, None, None, "b"), (5, None, None, "e"), (4, "A", "y", "d")],
        "row_id long, name string, addr string, v string",
    )
    got = sorted(tuple(r) for r in dedupe_keep_first(df, ["name", "addr"], ["row_id"]).collect())
    assert got == [(1, "A", "x", "a"), (2, None, None, "b"), (4, "A", "y", "d")]


def test_duplicate_keys_reports_every_repeated_row(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "k string, v int")
    got = sorted((r.k or "", r.v, r.dupes) for r in duplicate_keys(df, ["k"]).collect())
    assert got == [("", 4, 2), ("", 5, 2), ("a", 1, 2), ("a", 2, 2)]


def test_pivot_wide_fills_absent_with_null_and_rejects_repeats(spark):
    names = {"v1": "one", "v2": "two"}
    df = spark.createDataFrame([("g1", "v1", 1.0), ("g1", "zz", 9.0), ("g2", "v2", 2.0)], "id string, var string, val double")
    got = {r.id: (r.one, r.two) for r in pivot_wide(df, ["id"], "var", "val", names).collect()}
    assert got == {"g1": (1.0, None), "g2": (None, 2.0)}
    bad = spark.createDataFrame([("g1", "v1", 1.0), ("g1", "v1", 2.0)], "id string, var string, val double")
    with pytest.raises(Exception, match="two rows"):
        pivot_wide(bad, ["id"], "var", "val", names).collect()
