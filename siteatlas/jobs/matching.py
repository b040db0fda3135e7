"""Entry points that match owners and addresses to outside lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteatlas.jobs import common
from siteatlas.jobs.run import addresses_to_geocode
from siteatlas.plans import owners
from siteatlas.plans.street_geocode import geocode_along_streets


def owner_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """License accounts whose owner's name fits residents, with how well and whether they are likely Black-owned."""
    inp = common.inputs(spark, data_dir)
    return owners.account_matches(owners.match_owners(inp.license_owners, inp.business_licenses, inp.residents))


def fuzzy_address_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that need a point, placed along street centerlines despite misspelled names."""
    inp = common.inputs(spark, data_dir)
    return geocode_along_streets(addresses_to_geocode(inp), inp.street_segments)
