"""Entry points for census estimates, tract-to-area assignment and area profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.jobs import common
from siteatlas.operators import rollup
from siteatlas.plans import census as C
from siteatlas.session import stored_once
from siteatlas.sources import census as S


def census_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile estimates of 2019's five-year survey for Cook County, long form."""
    est = common.inputs(spark, data_dir).acs_estimates
    return S.census_extract(est, variables=list(S.PROFILE_VARIABLES)).select(
        "geoid", "name", "variable", "estimate", "moe"
    )


def variable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables of 2019's five-year survey with label and concept."""
    return S.variable_catalog(common.inputs(spark, data_dir).census_variables)


def tract_estimates_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per geography of 2019 with a column per profile variable."""
    wide = C.tract_estimates_wide(common.inputs(spark, data_dir).acs_estimates)
    return wide.select("geoid", *C.ESTIMATE_COLUMNS)


def tract_area_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tract-area pair sharing positive area, with the area and the tract's share."""
    inp = common.inputs(spark, data_dir)
    return C.tract_overlaps(inp.census_tracts, inp.community_areas)


def tract_area_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tract with the community area it overlaps most, or none."""
    inp = common.inputs(spark, data_dir)
    return C.tract_assignment(inp.census_tracts, inp.community_areas).select(
        "geoid10", "community", "overlap_fraction"
    )


def tracts_without_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracts that overlap no community area."""
    inp = common.inputs(spark, data_dir)
    return C.tracts_without_area(C.tract_assignment(inp.census_tracts, inp.community_areas))


def areas_without_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community areas that no tract is assigned to."""
    inp = common.inputs(spark, data_dir)
    return C.areas_without_tracts(inp.community_areas, C.tract_assignment(inp.census_tracts, inp.community_areas))


def tract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract estimates with each tract's area and Black population share."""
    return common.tract_profile(common.inputs(spark, data_dir))


def community_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """All community areas with housing-unit-weighted statistics."""
    return common.community_profile(common.inputs(spark, data_dir), rollup.INTENDED)


def community_profile_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roll-up with Black income as all-household income over Black housing units."""
    return common.community_profile(common.inputs(spark, data_dir), rollup.AS_WRITTEN)


def community_profile_skip_missing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roll-up where tracts lacking an income also leave out that income's weight."""
    return common.community_profile(common.inputs(spark, data_dir), rollup.SKIP_MISSING_WEIGHTS)


def community_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community roll-up for every survey year present."""
    inp = common.inputs(spark, data_dir)
    years = common.profile_years(inp.acs_estimates)
    profile = C.tract_profile(inp.census_tracts, inp.acs_estimates, inp.community_areas, year=None, years=years)
    return C.community_profile_by_year(profile, inp.community_areas, years)


def majority_black_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community areas whose Black population share is at least one half."""
    return common.majority_areas(common.inputs(spark, data_dir)).select(
        "community", "black_population_share", "total_population"
    )


def coordinate_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygons with any vertex outside valid longitude/latitude."""
    inp = common.inputs(spark, data_dir)
    return C.coordinate_range_check(inp.community_areas, inp.census_tracts)


def tract_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map table of tracts: share, income and log Black income scaled to 0..1."""
    profile = common.tract_profile(common.inputs(spark, data_dir))
    return C.choropleth(profile, ["geoid"], C.map_metrics())


def community_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map table of community areas: share, income and log Black income scaled to 0..1."""
    profile = common.community_profile(common.inputs(spark, data_dir))
    return C.choropleth(profile, ["community"], C.map_metrics())


def majority_area_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map table of majority-Black areas shaded by share."""
    majority = common.majority_areas(common.inputs(spark, data_dir))
    rows = C.choropleth(majority, ["community"], {"black_population_share": F.col("black_population_share")})
    return rows.select("community", "value", "scaled", "geometry")


def majority_area_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community areas whose majority holds, or is missed, beyond the survey's margin of error."""
    inp = common.inputs(spark, data_dir)
    # The spatial join runs once for the profile and the margins.
    assignment = stored_once(C.tract_assignment(inp.census_tracts, inp.community_areas), "tract_areas")
    tracts = C.tract_profile(inp.census_tracts, inp.acs_estimates, inp.community_areas, assignment=assignment)
    return C.share_certainty(C.community_profile(tracts, inp.community_areas), assignment, inp.acs_estimates)
