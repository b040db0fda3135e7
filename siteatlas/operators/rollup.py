"""Roll small-area estimates up to larger areas, and scale values for maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.numeric import finite_or_null, ratio, sum_or_zero
from siteatlas.operators.joins import broadcast_if_bounded

# Groups whose min and max may be broadcast back to the rows (one row each).
MAX_BROADCAST_GROUPS = 1_000_000

# Ways to roll the Black median household income up from tracts to areas.
INTENDED = "intended"  # sum(Hb * Ib') / sum(Hb)
AS_WRITTEN = "as_written"  # sum(H * I) / sum(Hb): all-household income over Black housing units
SKIP_MISSING_WEIGHTS = "skip_missing_weights"  # weights of tracts lacking the income are left out


def weighted_rollup(tracts: DataFrame, group_cols: list[str], formula: str = INTENDED) -> DataFrame:
    """Roll tract estimates up to areas with housing-unit-weighted incomes.

    ``tracts`` has ``total_housing_units`` (H), ``total_population`` (P),
    ``black_population`` (B), ``median_household_income`` (I),
    ``black_median_household_income`` (Ib) and ``black_population_share`` (s).
    With Hb = H * s and Ib' = Ib, else I:

    * total_population = sum P, black_population = sum B
    * median_household_income = sum(H * I) / sum H
    * black_median_household_income = sum(Hb * Ib') / sum Hb (``formula``
      picks the variant)
    * black_population_share = sum B / sum P

    Every sum skips NULL terms on its own and is 0 when all are NULL; a
    division by 0 gives NULL.
    """
    h = F.col("total_housing_units")
    i = F.col("median_household_income")
    ib = F.coalesce(F.col("black_median_household_income"), i)
    hb = h * F.col("black_population_share")
    skip = formula == SKIP_MISSING_WEIGHTS
    aggs = [
        sum_or_zero(F.col("total_population")).alias("total_population"),
        sum_or_zero(F.col("black_population")).alias("black_population"),
        sum_or_zero(h * i).alias("_hi"),
        sum_or_zero(F.when(i.isNotNull(), h) if skip else h).alias("_h"),
        sum_or_zero(hb * ib).alias("_hbib"),
        sum_or_zero(F.when(ib.isNotNull(), hb) if skip else hb).alias("_hb"),
    ]
    g = tracts.groupBy(*group_cols).agg(*aggs)
    black_num = F.col("_hi") if formula == AS_WRITTEN else F.col("_hbib")
    return g.select(
        *group_cols,
        F.col("total_population"),
        ratio(F.col("_hi"), F.col("_h")).alias("median_household_income"),
        F.col("black_population"),
        ratio(black_num, F.col("_hb")).alias("black_median_household_income"),
        ratio(F.col("black_population"), F.col("total_population")).alias("black_population_share"),
    )


def min_max_scaled(df: DataFrame, value: str, by: list[str], out: str = "scaled") -> DataFrame:
    """Scale ``value`` to 0..1 within each group of ``by``.

    scaled = (value - min) / (max - min) over the group's non-NULL finite
    values; 0.5 when min = max; NULL when the value is NULL. NaN and the
    infinities count as NULL. The per-group extremes are a partial aggregate
    with one row per group; they are broadcast back once counted to at most
    ``MAX_BROADCAST_GROUPS`` rows, else joined by a shuffle.
    """
    v = finite_or_null(F.col(value))
    clean = df.withColumn(value, v)
    ext = clean.groupBy(*by).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    ext, _ = broadcast_if_bounded(ext, MAX_BROADCAST_GROUPS)
    joined = clean.join(ext, by, "left")
    rng = F.col("_max") - F.col("_min")
    scaled = F.when(F.col(value).isNull(), F.lit(None).cast("double")).when(rng == 0, F.lit(0.5)).otherwise(
        (F.col(value) - F.col("_min")) / rng
    )
    return joined.withColumn(out, scaled).drop("_min", "_max")


def metric_rows(df: DataFrame, keys: list[str], metrics: dict[str, Column], keep: list[str]) -> DataFrame:
    """One row per input row and metric: ``keys, metric, value, keep...``."""
    arr = F.array(*[F.struct(F.lit(name).alias("metric"), c.cast("double").alias("value")) for name, c in metrics.items()])
    return df.select(*keys, *keep, F.inline(arr)).select(*keys, "metric", "value", *keep)
