"""Businesses behind repeated rows: chains of agreement, merged periods and yearly counts of made-up sites."""

from __future__ import annotations

import datetime as dt

import pytest

from siteatlas.plans import businesses as B

UNIVERSE = "universe_id string, name string, street_address string, phone string, source string, black_owned string"
LICENSES = "account_number string, site_number string, license_id string, license_start_date timestamp, expiration_date timestamp"


def day(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


@pytest.mark.parametrize("hot_key_rows", [1_000_000, 1])
def test_businesses_linked_only_through_others(spark, hot_key_rows):
    rows = [
        ("u5", "Corner Shop", "1 Main St, 2", None, "licenses", "likely"),
        ("u4", "CORNER SHOP.", "1  main st", "(1) 23", "mapcorps", "confirmed"),  # name and street as u5
        ("u3", "Other", "1 Main St", "123", "infogroup", "unverified"),  # street and phone as u4
        ("u2", "other", "9 Elm St", "1-2-3", "infogroup", "unverified"),  # name and phone as u3
        ("u1", "Corner Shop", "9 Oak St", "999", "infogroup", "unverified"),  # only the name
        ("u1", "Corner Shop", "9 Oak St", "999", "infogroup", "unverified"),
        ("u6", None, "1 Main St", "", "licenses", "likely"),  # only the street
        ("u7", "", "", None, "licenses", "likely"), ("u8", "", "", None, "licenses", "likely"),  # nothing agrees
    ]
    got = B.distinct_businesses(spark.createDataFrame(rows, UNIVERSE), hot_key_rows).collect()
    assert sorted((r.business_id, r.n_rows, tuple(r.sources), r.black_owned) for r in got) == [
        ("u1", 2, ("infogroup",), "unverified"), ("u2", 4, ("infogroup", "licenses", "mapcorps"), "confirmed"),
        ("u6", 1, ("licenses",), "likely"), ("u7", 1, ("licenses",), "likely"), ("u8", 1, ("licenses",), "likely")]
    assert B.distinct_businesses(spark.createDataFrame([], UNIVERSE)).count() == 0


def test_periods_and_turnover(spark):
    spans = [
        ("a", "1", "l1", "2015-01-01", "2015-12-31"), ("a", "1", "l2", "2015-02-01", "2015-03-01"),  # inside the first
        ("a", "1", "l3", "2016-01-01", "2016-06-30"), ("a", "1", "l3", "2016-01-01", "2016-06-30"),  # 24 hours later
        ("a", "1", "l4", "2016-07-01T00:00:01", "2017-01-01"),  # a second more
        ("a", None, "l5", "2016-01-01", "2016-01-01"), ("a", None, "l6", "2016-01-02", "2018-01-01"),
        ("b", "1", "l7", None, "2016-01-01"), ("b", "1", "l8", "2016-01-02", "2016-01-01"), ("b", "1", "l9", "2017-05-05", None),
    ]
    licenses = spark.createDataFrame([(a, s, i, day(x), day(y)) for a, s, i, x, y in spans], LICENSES)
    got = B.operating_periods(licenses, hot_key_rows=1).collect()
    assert {(r.account_number, r.site_number, r.opened, r.closed, r.n_licenses) for r in got} == {
        ("a", "1", day("2015-01-01"), day("2016-06-30"), 3), ("a", "1", day("2016-07-01T00:00:01"), day("2017-01-01"), 1),
        ("a", None, day("2016-01-01"), day("2018-01-01"), 2)}
    assert len(got) == 3

    tagged = licenses.selectExpr("*", "CASE WHEN license_id = 'l4' THEN 'WEST' WHEN license_id != 'l2' THEN 'EAST' END AS community")
    areas = spark.createDataFrame([("EAST",), ("WEST",), ("EMPTY",)], "community string")
    rows = B.turnover_by_area(tagged, areas, areas.filter("community = 'WEST'")).collect()
    assert {(r.community, r.year): (r.majority_black, r.n_opened, r.n_closed, r.n_open) for r in rows} == {
        ("EAST", 2015): (False, 1, 0, 1), ("EAST", 2016): (False, 1, 1, 1), ("WEST", 2015): (True, 0, 0, 0), ("WEST", 2016): (True, 1, 0, 1),
        ("EMPTY", 2015): (False, 0, 0, 0), ("EMPTY", 2016): (False, 0, 0, 0)}


@pytest.mark.parametrize("hot_key_rows", [1_000_000, 1])
def test_employment_follows_the_strongest_label(spark, hot_key_rows):
    universe = spark.createDataFrame([
        ("c1", "Corner Shop", "1 Main St", "123", "certified", "confirmed"),
        ("e1", "CORNER SHOP", "1 Main St", None, "infogroup", "unverified"),  # the same business as c1
        ("e1", "Corner Shop", "1 Main St", None, "infogroup", "unverified"),  # a repeated id with its own values
        ("e2", "Bakery", "2 Elm St", "456", "infogroup", "unverified"),
        ("e3", "Far away", "3 Oak St", "789", "infogroup", "unverified"),
    ], UNIVERSE)
    nan, inf = float("nan"), float("inf")
    sites = [("e1", "EAST", 5, 10.0), ("e1", "WEST", 7, 1.5), ("e2", "EAST", None, None), ("c1", "EAST", None, None), ("e3", None, 9, 9.0)]
    tagged = spark.createDataFrame(sites, "universe_id string, community string, employees long, sales double")
    got = B.employment_by_ownership(tagged, B.business_members(universe), hot_key_rows).collect()
    assert sorted(map(tuple, got)) == [
        ("EAST", "confirmed", 1, 5, 10.0), ("EAST", "unverified", 1, 0, 0.0), ("WEST", "confirmed", 1, 7, 1.5)]

    establishments = spark.createDataFrame(
        [("e1", (1.0, 2.0), 5, nan), ("e1", (1.0, 2.0), 6, inf), ("e2", (1.0, 2.0), None, 3.0)],
        "universe_id string, geometry struct<x double, y double>, employee_size_5_location long, sales_volume_9_location double")
    placed = B.sites_with_staff(universe.selectExpr("*", "0D AS lon", "0D AS lat"), establishments)
    assert sorted(map(tuple, placed.collect()), key=str) == [
        ("c1", 0.0, 0.0, None, None), ("e1", 1.0, 2.0, 5, None), ("e1", 1.0, 2.0, 6, None), ("e2", 1.0, 2.0, None, 3.0)]
