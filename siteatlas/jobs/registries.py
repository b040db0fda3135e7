"""Entry points for cleaning the registries and auditing what cleaning does.

Each function takes a Spark session and the folder holding the input tables
(``{name}.parquet``) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.jobs import common
from siteatlas.operators.tables import dedupe_keep_first, sequential_id
from siteatlas.plans import audits as A
from siteatlas.plans import registries as R


def industry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and title of every complete row of the industry code hierarchy."""
    return common.lookup(common.inputs(spark, data_dir))


def certified_industry_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 6- and 4-character industry codes derived from each firm's free-text code fields."""
    firms = common.inputs(spark, data_dir).certified_firms
    return R.certified_codes(firms).select("row_id", "naics6", "naics4")


def ethnicity_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ethnicity values of the firm directory, so the filter list can be checked."""
    return A.ethnicity_values(common.inputs(spark, data_dir).certified_firms)


def certified_firm_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first firm row (lowest row_id) per company name and address."""
    firms = common.inputs(spark, data_dir).certified_firms.select(
        "row_id", "company_name", "physical_address", "ethnicity"
    )
    return dedupe_keep_first(firms, ["company_name", "physical_address"], ["row_id"])


def geocode_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firm's point from the first provider that knows its address (NULL if none)."""
    inp = common.inputs(spark, data_dir)
    firms = inp.certified_firms.select("row_id", "physical_address", "city", "state", "zip")
    return R.geocode_firms(firms, common.winners(inp)).select("row_id", "lat", "long", "geo_method")


def certified_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located, numbered Black-owned certified firms with industry titles."""
    inp = common.inputs(spark, data_dir)
    return R.certified_sites(inp.certified_firms, common.lookup(inp), common.winners(inp))


def field_survey_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open field-survey places, numbered before unlocated ones leave."""
    return R.field_survey_sites(common.inputs(spark, data_dir).field_survey)


def establishment_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located establishments with 4- and 6-digit industry titles."""
    inp = common.inputs(spark, data_dir)
    return R.establishment_sites(inp.establishments, common.lookup(inp))


def license_coordinate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-city licenses with coordinates filled from stored geocoding answers."""
    inp = common.inputs(spark, data_dir)
    return R.license_backfill(inp.business_licenses, common.winners(inp))


def backfill_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many in-city license rows had, gained or lacked a point."""
    inp = common.inputs(spark, data_dir)
    return A.backfill_outcomes(inp.business_licenses, common.winners(inp))


def license_owner_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """All license rows joined to the owner-match list by account."""
    inp = common.inputs(spark, data_dir)
    lic = inp.business_licenses.select("id", "license_id", "account_number")
    return R.match_accounts(lic, inp.owner_matches).select(
        "id", "license_id", "account_number", "match_label", "match_score"
    )


def license_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located in-city licenses of matched owners, as sites."""
    inp = common.inputs(spark, data_dir)
    return R.license_sites(R.license_backfill(inp.business_licenses, common.winners(inp)), inp.owner_matches)


def license_sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license row numbered 1..N by id, independent of how the data is split."""
    lic = common.inputs(spark, data_dir).business_licenses.select("id", "license_id", "account_number")
    return sequential_id(lic, [F.col("id").asc_nulls_last()], "seq_id")


def registry_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose registry key repeats in its cleaned registry."""
    r = common.registries(common.inputs(spark, data_dir))
    return A.registry_key_audit(r.certified, r.licenses, r.establishments, r.field_survey)


def dropped_rows_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each registry loses on the way into the universe, by first reason."""
    inp = common.inputs(spark, data_dir)
    return A.dropped_rows_by_reason(
        inp.certified_firms, inp.field_survey, inp.establishments, inp.business_licenses,
        inp.owner_matches, common.winners(inp),
    )


def industry_title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many certified and establishment sites find an industry title."""
    inp = common.inputs(spark, data_dir)
    lk, w = common.lookup(inp), common.winners(inp)
    return A.industry_title_coverage(
        R.certified_sites(inp.certified_firms, lk, w), R.establishment_sites(inp.establishments, lk)
    )
