"""Census tracts to community areas: pivot, assign, roll up, and map tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.geometry import vertices_in_range
from siteatlas.functions.numeric import natural_log, ratio, sum_or_zero
from siteatlas.functions.text import pad_left
from siteatlas.operators.rollup import INTENDED, metric_rows, min_max_scaled, weighted_rollup
from siteatlas.operators.spatial import largest_overlap_join, overlap_fractions
from siteatlas.operators.tables import pivot_wide
from siteatlas.sources.census import (
    DEFAULT_COUNTY,
    DEFAULT_STATE,
    DEFAULT_SURVEY,
    DEFAULT_YEAR,
    PROFILE_VARIABLES,
    census_extract,
)

GEOID_WIDTH = 11
ESTIMATE_COLUMNS = tuple(PROFILE_VARIABLES.values())
PROFILE_COLUMNS = (
    "community",
    "total_population",
    "median_household_income",
    "black_population",
    "black_median_household_income",
    "black_population_share",
)
SURVEY_KEYS = ("year", "survey", "state", "county")
# Share of Black residents from which an area is selected (inclusive).
MAJORITY_THRESHOLD = 0.5


def padded_geoid(c: str = "geoid10"):
    return pad_left(F.col(c), GEOID_WIDTH)


def tract_estimates_wide(
    estimates: DataFrame,
    year: int | None = DEFAULT_YEAR,
    survey: str = DEFAULT_SURVEY,
    state: str | None = None,
    county: str | None = None,
) -> DataFrame:
    """One row per geoid (and year when ``year`` is None) with the five profile estimates."""
    rows = census_extract(estimates, year, survey, state, county, list(PROFILE_VARIABLES))
    ids = ["geoid"] if year is not None else ["geoid", "year"]
    return pivot_wide(rows, ids, "variable", "estimate", PROFILE_VARIABLES)


def tract_overlaps(tracts: DataFrame, areas: DataFrame) -> DataFrame:
    """Tract-area pairs with positive shared area: geoid10, community, overlap_area, tract_fraction."""
    fr = overlap_fractions(
        tracts.select("geoid10", "geometry"), ["geoid10"], areas.select("community", "geometry"), ["community"]
    )
    return fr.select("geoid10", "community", "overlap_area", F.col("left_fraction").alias("tract_fraction"))


def tract_assignment(tracts: DataFrame, areas: DataFrame) -> DataFrame:
    """Every tract with the area it overlaps most (NULL if none): geoid10, geometry, community, overlap_fraction."""
    return largest_overlap_join(
        tracts.select("geoid10", "geometry"), ["geoid10"], areas.select("community", "geometry"), "community"
    )


def tract_profile(
    tracts: DataFrame,
    estimates: DataFrame,
    areas: DataFrame,
    year: int | None = DEFAULT_YEAR,
    assignment: DataFrame | None = None,
    years: Column | None = None,
) -> DataFrame:
    """Tract estimates with each tract's area and Black population share.

    Estimates are those of the county (state 17, county 031); tracts with no
    area are dropped. With ``year=None`` every assigned tract appears once per
    year in the array ``years`` (the assignment is the same every year), with a ``year``
    column and NULL estimates where that year has none.
    """
    a = assignment if assignment is not None else tract_assignment(tracts, areas)
    a = a.filter(F.col("community").isNotNull()).select(
        padded_geoid().alias("geoid"), "community", "geometry"
    )
    wide = tract_estimates_wide(estimates, year, DEFAULT_SURVEY, DEFAULT_STATE, DEFAULT_COUNTY)
    if year is None:
        a = a.withColumn("_years", years).withColumn("year", F.explode("_years")).drop("_years")
        p = a.join(wide, ["geoid", "year"], "left")
    else:
        p = a.join(wide, "geoid", "left")
    extra = [] if year is not None else ["year"]
    return p.select(
        *extra,
        "geoid",
        *ESTIMATE_COLUMNS,
        "community",
        ratio(F.col("black_population"), F.col("total_population")).alias("black_population_share"),
        "geometry",
    )


def community_profile(profile: DataFrame, areas: DataFrame, formula: str = INTENDED) -> DataFrame:
    """Every area with its rolled-up statistics (NULL for areas with no tract) and geometry."""
    stats = weighted_rollup(profile, ["community"], formula)
    out = areas.select("community", "geometry").join(stats, "community", "left")
    return out.select(*PROFILE_COLUMNS, "geometry")


def community_profile_by_year(profile_by_year: DataFrame, areas: DataFrame, years: Column) -> DataFrame:
    """The roll-up for every year; each area appears once per year, NULL where no data."""
    stats = weighted_rollup(profile_by_year, ["year", "community"])
    grid = areas.select("community", years.alias("_years")).select("community", F.explode("_years").alias("year"))
    out = grid.join(stats, ["year", "community"], "left")
    return out.select("year", *PROFILE_COLUMNS)


def majority_areas(profile: DataFrame, threshold: float = MAJORITY_THRESHOLD) -> DataFrame:
    """Areas whose Black population share is at least ``threshold`` (NULL share is out)."""
    return profile.filter(F.col("black_population_share") >= threshold)


def areas_without_tracts(areas: DataFrame, assignment: DataFrame) -> DataFrame:
    """Areas that no tract is assigned to."""
    used = assignment.filter(F.col("community").isNotNull()).select("community")
    return areas.join(used, "community", "left_anti").select("community", "area_number")


def tracts_without_area(assignment: DataFrame) -> DataFrame:
    return assignment.filter(F.col("community").isNull()).select(padded_geoid().alias("geoid"), "geometry")


def choropleth(df: DataFrame, keys: list[str], metrics: dict) -> DataFrame:
    """Map table: one row per feature and metric with the value scaled to 0..1 per metric."""
    rows = metric_rows(df, keys, metrics, ["geometry"])
    scaled = min_max_scaled(rows, "value", ["metric"])
    return scaled.select(*keys, "metric", "value", "scaled", "geometry")


def map_metrics() -> dict:
    return {
        "black_population_share": F.col("black_population_share"),
        "median_household_income": F.col("median_household_income"),
        "log_black_median_household_income": natural_log(F.col("black_median_household_income")),
    }


def coordinate_range_check(areas: DataFrame, tracts: DataFrame) -> DataFrame:
    """Flag features with any vertex outside longitude +-180 or latitude +-90."""
    a = areas.select(
        F.lit("community_areas").alias("layer"), F.col("community").alias("feature_id"),
        vertices_in_range("geometry").alias("in_range"),
    )
    t = tracts.select(
        F.lit("census_tracts").alias("layer"), F.col("geoid10").alias("feature_id"),
        vertices_in_range("geometry").alias("in_range"),
    )
    return a.unionByName(t)


def share_certainty(profile: DataFrame, assignment: DataFrame, estimates: DataFrame) -> DataFrame:
    """Whether each area's Black population share is above or below one half beyond the survey's margin of error.

    Margins of tracts add up as the root of their summed squares, missing ones
    counting as 0. That of the share p = B / P is ``sqrt(mB^2 - p^2 mP^2) / P``, or with a plus
    where the difference is negative. Areas without a share are left out.
    """
    rows = census_extract(estimates, variables=["B02001_001", "B02009_001"])
    margins = pivot_wide(rows, ["geoid"], "variable", "moe", {"B02001_001": "population_moe", "B02009_001": "black_moe"})
    tracts = assignment.filter(F.col("community").isNotNull()).select(padded_geoid().alias("geoid"), "community")
    squares = tracts.join(margins, "geoid").groupBy("community").agg(
        *[sum_or_zero(F.col(c) * F.col(c)).alias(c) for c in ("population_moe", "black_moe")])
    p, total = F.col("black_population_share"), F.col("total_population")
    black, scaled = (F.coalesce(c, F.lit(0.0)) for c in (F.col("black_moe"), p * p * F.col("population_moe")))
    margin = ratio(F.sqrt(F.when(black >= scaled, black - scaled).otherwise(black + scaled)), total)
    out = profile.filter(p.isNotNull()).join(squares, "community", "left").withColumn("share_moe", margin)
    return out.select(
        "community", "black_population_share", "share_moe", (p >= MAJORITY_THRESHOLD).alias("selected"),
        F.coalesce(F.abs(p - 0.5) > F.col("share_moe"), F.lit(False)).alias("certain"))


def majority_areas_by_survey(
    estimates: DataFrame,
    assignment: DataFrame,
    year: int | None = None,
    survey: str | None = None,
    state: str | None = None,
    county: str | None = None,
) -> DataFrame:
    """Majority-Black areas for every survey year, survey, state and county, or for the given ones.

    State and county are the first two and the next three characters of the
    tract's id. Returns ``year``, ``survey``, ``state``, ``county`` and ``community``.
    """
    rows = estimates.filter(F.length("geoid") >= 5).withColumns(
        {"state": F.substring("geoid", 1, 2), "county": F.substring("geoid", 3, 3)})
    for name, value in (("year", year), ("survey", survey), ("state", state), ("county", county)):
        if value is not None:
            rows = rows.filter(F.col(name) == value)
    counts = pivot_wide(rows, [*SURVEY_KEYS, "geoid"], "variable", "estimate",
                        {v: c for v, c in PROFILE_VARIABLES.items() if c in ("total_population", "black_population")})
    tracts = assignment.filter(F.col("community").isNotNull()).select(padded_geoid().alias("geoid"), "community")
    sums = counts.join(tracts, "geoid").groupBy(*SURVEY_KEYS, "community").agg(
        ratio(sum_or_zero(F.col("black_population")), sum_or_zero(F.col("total_population"))).alias("share"))
    return sums.filter(F.col("share") >= MAJORITY_THRESHOLD).select(*SURVEY_KEYS, "community")
