"""Roll-up of tract estimates to areas on hand-computed values."""

from __future__ import annotations

import pytest

from siteatlas.operators import rollup
from siteatlas.operators.rollup import min_max_scaled

# Tracts of three areas: (area, P, B, H, I, Ib); share s = B / P.
TRACTS = [
    ("A", 1000.0, 800.0, 400.0, 50000.0, 40000.0),
    ("A", 1000.0, 200.0, 600.0, 70000.0, None),
    ("B", 500.0, 100.0, 200.0, None, None),
    ("B", 1500.0, 300.0, 600.0, 80000.0, 60000.0),
    ("C", 0.0, 0.0, 0.0, None, None),
]


def tracts(spark):
    rows = [(a, p, b, h, i, ib, (b / p) if p else None) for a, p, b, h, i, ib in TRACTS]
    return spark.createDataFrame(
        rows,
        "community string, total_population double, black_population double, total_housing_units double, "
        "median_household_income double, black_median_household_income double, black_population_share double",
    )


def rolled(spark, formula):
    return {r.community: r for r in rollup.weighted_rollup(tracts(spark), ["community"], formula).collect()}


def test_intended_formula(spark):
    got = rolled(spark, rollup.INTENDED)
    assert got["A"].black_population_share == 0.5
    assert got["B"].black_population_share == pytest.approx(0.2)
    assert got["C"].black_population_share is None
    assert got["C"].total_population == 0.0
    assert got["A"].median_household_income == pytest.approx(62000)
    assert got["B"].median_household_income == pytest.approx(60000)
    assert got["C"].median_household_income is None
    assert got["A"].black_median_household_income == pytest.approx(48181.818, rel=1e-6)
    assert got["B"].black_median_household_income == pytest.approx(45000)


def test_skip_missing_weights(spark):
    got = rolled(spark, rollup.SKIP_MISSING_WEIGHTS)
    assert got["A"].median_household_income == pytest.approx(62000)
    assert got["B"].median_household_income == pytest.approx(80000)
    assert got["B"].black_median_household_income == pytest.approx(60000)


def test_as_written_formula(spark):
    got = rolled(spark, rollup.AS_WRITTEN)
    assert got["A"].black_median_household_income == pytest.approx(140909.09, rel=1e-6)
    assert got["B"].black_median_household_income == pytest.approx(300000)


def test_weighted_mean_lies_between_inputs_when_nothing_is_missing(spark):
    got = rolled(spark, rollup.INTENDED)
    assert 50000 <= got["A"].median_household_income <= 70000


def test_min_max_scaling(spark):
    df = spark.createDataFrame(
        [("m", "a", 1.0), ("m", "b", 3.0), ("m", "c", None), ("m", "d", float("nan")), ("k", "a", 5.0), ("k", "b", 5.0)],
        "metric string, key string, value double",
    )
    got = {(r.metric, r.key): r.scaled for r in min_max_scaled(df, "value", ["metric"]).collect()}
    assert got == {("m", "a"): 0.0, ("m", "b"): 1.0, ("m", "c"): None, ("m", "d"): None, ("k", "a"): 0.5, ("k", "b"): 0.5}
