"""Checks a person would otherwise run by eye: lost rows, repeated keys, coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.text import is_one_of
from siteatlas.operators.tables import duplicate_keys
from siteatlas.plans.registries import (
    BLACK_OWNED_ETHNICITIES,
    CLOSED_STATUS,
    LICENSE_CITY,
    backfill_detail,
    black_owned_firms,
    geocode_firms,
)


def ethnicity_values(firms: DataFrame) -> DataFrame:
    """Distinct ethnicity values (NULL included) with counts and whether the filter keeps them."""
    return firms.groupBy("ethnicity").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "selected", is_one_of(F.col("ethnicity"), list(BLACK_OWNED_ETHNICITIES))
    )


def registry_key_audit(certified: DataFrame, licenses: DataFrame, establishments: DataFrame, survey: DataFrame) -> DataFrame:
    """Rows whose source key occurs twice or more in its cleaned registry."""
    parts = []
    for df, key in ((certified, "mwdbe_id"), (licenses, "license_id"), (establishments, "abi"), (survey, "mapcorps_id")):
        d = duplicate_keys(df.select("source", key, "universe_id"), [key])
        parts.append(d.select("source", F.col(key).cast("string").alias("source_key"), "universe_id", "dupes"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def universe_id_audit(universe: DataFrame) -> DataFrame:
    """Universe rows whose universe_id occurs twice or more, with the count."""
    d = duplicate_keys(universe.select("universe_id", "source", "name"), ["universe_id"])
    return d.select("universe_id", "source", "name", "dupes")


def _counts(df: DataFrame, source: str) -> DataFrame:
    return (
        df.filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(source).alias("source"), "reason", "n")
    )


def dropped_rows_by_reason(
    firms: DataFrame,
    survey: DataFrame,
    establishments: DataFrame,
    licenses: DataFrame,
    matches: DataFrame,
    winners: DataFrame,
) -> DataFrame:
    """Rows each registry loses on the way into the universe, by the first rule that removes them.

    certified (mwdbe): ethnicity, no_point, duplicate (same name and address,
    higher row_id); field survey (mapcorps): status, no_point; establishments
    (infogroup): no_point; licenses: city, no_point (after backfill),
    no_owner_match. Only reasons with rows appear.
    """
    # certified firms
    eth_out = firms.filter(~is_one_of(F.col("ethnicity"), list(BLACK_OWNED_ETHNICITIES))).select(
        F.lit("ethnicity").alias("reason")
    )
    geo = geocode_firms(black_owned_firms(firms), winners)
    has_point = F.col("lat").isNotNull() & F.col("long").isNotNull()
    no_point = geo.filter(~has_point).select(F.lit("no_point").alias("reason"))
    kept = geo.filter(has_point)
    dup = kept.groupBy("company_name", "physical_address").agg((F.count(F.lit(1)) - 1).alias("n"))
    dup = dup.agg(F.sum("n").alias("n")).select(
        F.lit("mwdbe").alias("source"), F.lit("duplicate").alias("reason"), F.col("n").cast("long").alias("n")
    )
    certified = _counts(eth_out.unionByName(no_point), "mwdbe").unionByName(dup)

    # field survey
    status_ok = F.col("placestatus").isNotNull() & (F.col("placestatus") != CLOSED_STATUS)
    survey_reason = survey.select(
        F.when(~status_ok, F.lit("status"))
        .when(F.col("lat").isNull() | F.col("lng").isNull(), F.lit("no_point"))
        .alias("reason")
    )
    field = _counts(survey_reason, "mapcorps")

    # establishments
    est_reason = establishments.select(
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_point")).alias("reason")
    )
    est = _counts(est_reason, "infogroup")

    # licenses
    city = licenses.select(
        F.when(~F.coalesce(F.col("city") == LICENSE_CITY, F.lit(False)), F.lit("city")).alias("reason")
    )
    detail = backfill_detail(licenses, winners)
    lic_no_point = detail.select(
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_point")).alias("reason")
    )
    located = detail.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    accounts = matches.select("account_number").distinct()
    unmatched = located.join(accounts, "account_number", "left_anti").select(F.lit("no_owner_match").alias("reason"))
    lic = _counts(city.unionByName(lic_no_point).unionByName(unmatched), "licenses")

    out = reduce(lambda a, b: a.unionByName(b), [certified, field, est, lic])
    return out.filter(F.col("n") >= 1)


def industry_title_coverage(certified: DataFrame, establishments: DataFrame) -> DataFrame:
    """Rows with a 4- and 6-digit industry title, per source, and the 6-digit share."""
    def cover(df: DataFrame, source: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("naics4_title").alias("n_titled4"),
            F.count("naics6_title").alias("n_titled6"),
        ).select(
            F.lit(source).alias("source"), "n_rows", "n_titled4", "n_titled6",
            F.try_divide(F.col("n_titled6").cast("double"), F.col("n_rows").cast("double")).alias("share6"),
        )
    return cover(certified, "mwdbe").unionByName(cover(establishments, "infogroup"))


def backfill_outcomes(licenses: DataFrame, winners: DataFrame) -> DataFrame:
    """How each in-city license row gets, or fails to get, its coordinates."""
    return backfill_detail(licenses, winners).groupBy(F.col("_outcome").alias("outcome")).agg(
        F.count(F.lit(1)).alias("n")
    )
