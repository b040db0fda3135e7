"""Census survey estimates and the variable catalog, read from stored tables.

Estimates are stored long: one row per geography, variable, year and survey.
A request names a year, a survey, a state and county (a geography-id prefix)
and the variables wanted; the filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Census variables of the neighborhood profile, by the column each becomes.
PROFILE_VARIABLES = {
    "B25001_001": "total_housing_units",
    "B02001_001": "total_population",
    "B02009_001": "black_population",
    "B19013_001": "median_household_income",
    "B19013B_001": "black_median_household_income",
}
# Five-year survey of 2019, for Cook County, Illinois (state 17, county 031).
DEFAULT_YEAR = 2019
DEFAULT_SURVEY = "acs5"
DEFAULT_STATE = "17"
DEFAULT_COUNTY = "031"


def census_extract(
    estimates: DataFrame,
    year: int | None = DEFAULT_YEAR,
    survey: str = DEFAULT_SURVEY,
    state: str | None = DEFAULT_STATE,
    county: str | None = DEFAULT_COUNTY,
    variables: list[str] | None = None,
) -> DataFrame:
    """Estimates for one year (or all years when ``year`` is None), survey and county.

    Rows keep their stored columns; NULL estimates (suppressed values) stay.
    """
    cond = F.col("survey") == survey
    if year is not None:
        cond = cond & (F.col("year") == year)
    if variables is not None:
        cond = cond & F.col("variable").isin(list(variables))
    prefix = (state or "") + (county or "")
    if prefix:
        cond = cond & F.col("geoid").startswith(prefix)
    return estimates.filter(cond)


def variable_catalog(variables: DataFrame, year: int = DEFAULT_YEAR, dataset: str = DEFAULT_SURVEY) -> DataFrame:
    """Variables of one dataset and year: name, label and concept."""
    return variables.filter((F.col("year") == year) & (F.col("dataset") == dataset)).select(
        "name", "label", "concept"
    )
