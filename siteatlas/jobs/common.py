"""Shared building blocks of the entry points: the inputs of one folder, cleaned."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.operators.geocode import best_answers
from siteatlas.plans import census as C
from siteatlas.plans import registries as R
from siteatlas.plans import universe as U
from siteatlas.sources.tables import Inputs


@dataclass
class Registries:
    certified: DataFrame
    licenses: DataFrame
    establishments: DataFrame
    field_survey: DataFrame


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


def winners(inp: Inputs) -> DataFrame:
    return best_answers(inp.address_points)


def lookup(inp: Inputs) -> DataFrame:
    return R.industry_lookup(inp.industry_codes)


def registries(inp: Inputs, answers: DataFrame | None = None) -> Registries:
    """The four cleaned site tables (certified and field-survey numbering runs here)."""
    w = answers if answers is not None else winners(inp)
    # Winners picked from the stored answers are never more than those answers.
    bound = None if answers is not None else inp.address_points
    lk = lookup(inp)
    return Registries(
        certified=R.certified_sites(inp.certified_firms, lk, w, bound),
        licenses=R.license_sites(
            R.license_backfill(inp.business_licenses, w, winners_bound=bound), inp.owner_matches
        ),
        establishments=R.establishment_sites(inp.establishments, lk),
        field_survey=R.field_survey_sites(inp.field_survey),
    )


def universe(inp: Inputs, regs: Registries | None = None) -> DataFrame:
    r = regs or registries(inp)
    return U.business_universe(r.certified, r.licenses, r.establishments, r.field_survey)


def tagged_universe(inp: Inputs) -> DataFrame:
    return U.tag_areas(universe(inp), inp.community_areas)


def tract_profile(inp: Inputs) -> DataFrame:
    return C.tract_profile(inp.census_tracts, inp.acs_estimates, inp.community_areas)


def community_profile(inp: Inputs, formula: str = "intended") -> DataFrame:
    return C.community_profile(tract_profile(inp), inp.community_areas, formula)


def majority_areas(inp: Inputs) -> DataFrame:
    return C.majority_areas(community_profile(inp))


def profile_years(estimates: DataFrame) -> Column:
    """Array of the survey years present for the county, found when the query runs."""
    rows = estimates.filter(
        (F.col("survey") == C.DEFAULT_SURVEY) & F.col("geoid").startswith(C.DEFAULT_STATE + C.DEFAULT_COUNTY)
    )
    return rows.agg(F.sort_array(F.collect_set("year"))).scalar()
