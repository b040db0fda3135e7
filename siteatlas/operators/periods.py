"""Merge overlapping spans of time into unbroken periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_periods(spans: DataFrame, keys: list[str], start: str, end: str, gap_hours: int = 24) -> DataFrame:
    """The unbroken period that each span of a key belongs to.

    Spans of one key (NULL keys are equal) are in one period when they overlap,
    touch or lie at most ``gap_hours`` apart, also through others. Spans with a
    missing end or start, or ending before they start, are left out. Returns
    one row for each key and distinct start: ``keys``, ``start``, ``opened``
    and ``closed`` of its period.

    Spans are first reduced to the longest one from each start, which Spark does
    before the shuffle, so a key with very many rows sends few on.
    """
    valid = spans.filter(F.col(start) <= F.col(end))
    longest = valid.groupBy(*keys, start).agg(F.max(end).alias("_end"))
    in_order = Window.partitionBy(*keys).orderBy(start)
    reached = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.col(start) > reached + F.expr(f"INTERVAL {gap_hours} HOURS"))
    opened = longest.withColumn("_begins", F.when(begins, F.col(start)))
    opened = opened.withColumn("opened", F.max("_begins").over(in_order))
    return opened.withColumn("closed", F.max("_end").over(Window.partitionBy(*keys, "opened"))).select(*keys, start, "opened", "closed")
