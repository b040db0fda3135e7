"""Dropped-row accounting and map tables, checked against independent recounts."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from siteatlas.jobs import census, common, registries, sites
from siteatlas.plans.registries import LICENSE_CITY, license_backfill

FOLDERS = ["sf0.01", "odd"]
INPUT_TABLE = {"mwdbe": "certified_firms", "mapcorps": "field_survey", "infogroup": "establishments"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_dropped_rows_plus_universe_rows_give_the_input_rows(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    dropped = registries.dropped_rows_by_reason(spark, d).collect()
    assert all(r.n >= 1 for r in dropped)
    assert len({(r.source, r.reason) for r in dropped}) == len(dropped)
    lost = {}
    for r in dropped:
        lost[r.source] = lost.get(r.source, 0) + r.n
    kept = {r.source: r.n for r in sites.business_universe(spark, d).groupBy("source").count().withColumnRenamed("count", "n").collect()}
    for source, table in INPUT_TABLE.items():
        rows = spark.read.parquet(os.path.join(d, f"{table}.parquet")).count()
        assert lost.get(source, 0) + kept.get(source, 0) == rows, source


@pytest.mark.parametrize("folder", FOLDERS)
def test_license_reasons_match_a_recount(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r.reason: r.n for r in registries.dropped_rows_by_reason(spark, d).collect() if r.source == "licenses"}
    inp = common.inputs(spark, d)
    lic = inp.business_licenses
    in_city = lic.filter(F.col("city") == LICENSE_CITY)
    backfilled = license_backfill(lic, common.winners(inp))
    accounts = {r.account_number for r in inp.owner_matches.select("account_number").collect()}
    no_match = sum(1 for r in backfilled.select("account_number").collect() if r.account_number not in accounts)
    want = {
        "city": lic.count() - in_city.count(),
        "no_point": in_city.count() - backfilled.count(),
        "no_owner_match": no_match,
    }
    assert got == {k: v for k, v in want.items() if v > 0}


def _scaled(values):
    finite = [v for v in values if v is not None and math.isfinite(v)]
    lo, hi = (min(finite), max(finite)) if finite else (None, None)

    def one(v):
        if v is None or not math.isfinite(v):
            return None
        return 0.5 if hi == lo else (v - lo) / (hi - lo)

    return [one(v) for v in values]


def _log(v):
    return math.log(v) if v is not None and v > 0 else None


def _expected_map(profile_rows, key):
    metrics = {
        "black_population_share": lambda r: r.black_population_share,
        "median_household_income": lambda r: r.median_household_income,
        "log_black_median_household_income": lambda r: _log(r.black_median_household_income),
    }
    out = {}
    for metric, get in metrics.items():
        values = [get(r) for r in profile_rows]
        for r, v, s in zip(profile_rows, values, _scaled(values)):
            out[(r[key], metric)] = (v, s)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def _same(got, want):
    assert set(got) == set(want)
    for k in want:
        assert _close(got[k][0], want[k][0]) and _close(got[k][1], want[k][1]), k


@pytest.mark.parametrize("folder", FOLDERS)
def test_tract_and_community_maps_scale_each_metric(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    tracts = census.tract_profile(spark, d).drop("geometry").collect()
    got = {(r.geoid, r.metric): (r.value, r.scaled) for r in census.tract_choropleth(spark, d).collect()}
    _same(got, _expected_map(tracts, "geoid"))
    areas = census.community_profile(spark, d).drop("geometry").collect()
    got = {(r.community, r.metric): (r.value, r.scaled) for r in census.community_choropleth(spark, d).collect()}
    _same(got, _expected_map(areas, "community"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_majority_map_shades_only_majority_areas(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    majority = [r for r in census.community_profile(spark, d).collect()
                if r.black_population_share is not None and r.black_population_share >= 0.5]
    shares = [r.black_population_share for r in majority]
    want = {r.community: (v, s) for r, v, s in zip(majority, shares, _scaled(shares))}
    got = {r.community: (r.value, r.scaled) for r in census.majority_area_map(spark, d).collect()}
    _same(got, want)
