"""Entry points for the businesses behind the registries' rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteatlas.jobs import common
from siteatlas.plans import businesses as B
from siteatlas.plans import registries as R
from siteatlas.plans import universe as U
from siteatlas.session import stored_once


def distinct_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The universe's rows grouped into businesses, with their strongest ownership label."""
    return B.distinct_businesses(common.universe(common.inputs(spark, data_dir)))


def employment_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs and sales that Black-owned and other businesses of each community area account for."""
    inp = common.inputs(spark, data_dir)
    registries = common.registries(inp)
    # Grouping the businesses and placing the sites both read it.
    universe = stored_once(common.universe(inp, registries).select(*B.MEMBER_COLUMNS, "lon", "lat"), "universe")
    tagged = U.tag_areas(B.sites_with_staff(universe, registries.establishments), inp.community_areas)
    return B.employment_by_ownership(tagged, B.business_members(universe))


def license_operating_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each licensed site was in business, its licenses merged across renewals."""
    return B.operating_periods(common.inputs(spark, data_dir).business_licenses)


def business_turnover_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licensed businesses opened, closed and open per community area and year."""
    inp = common.inputs(spark, data_dir)
    licenses = R.license_backfill(inp.business_licenses, common.winners(inp), winners_bound=inp.address_points)
    columns = (*B.LICENSED_SITE, "license_start_date", "expiration_date", "longitude", "latitude")
    tagged = U.tag_areas(licenses.select(*columns), inp.community_areas, x="longitude", y="latitude")
    return B.turnover_by_area(tagged, inp.community_areas, common.majority_areas(inp))
