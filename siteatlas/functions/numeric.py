"""Arithmetic that never raises and never yields NaN or infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(c: Column) -> Column:
    """NULL in place of NaN and the infinities, so they never pass a threshold."""
    bad = F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
    return F.when(~bad, c)


def ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the divisor is 0 or NULL or the result is not finite."""
    return finite_or_null(F.try_divide(num.cast("double"), den.cast("double")))


def sum_or_zero(c: Column) -> Column:
    """Sum that skips NULL terms and is 0 when every term is NULL."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def natural_log(c: Column) -> Column:
    """Natural log, NULL for values that are NULL or <= 0."""
    return F.when(c > 0, F.ln(c))
