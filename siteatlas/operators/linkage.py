"""Find the rows of a table that stand for the same thing."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.operators.components import connected_components
from siteatlas.operators.joins import DEFAULT_HOT_KEY_ROWS, skew_split_join
from siteatlas.session import stored_once


def agreeing_groups(
    df: DataFrame, id_col: str, fields: list[str], at_least: int = 2, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """The group of every id: ids belong together when they agree in ``at_least`` of the text ``fields``.

    Groups reach through others: a with b and b with c makes one group of all
    three. Missing and empty values never agree. An id may have several rows and
    brings them all into its group. Returns ``id_col`` and ``group``, the lowest
    id of the group in binary order, for the ids that are grouped with others.

    Rows that share values are never paired with each other: each is linked to
    the lowest id with the same values, so a value shared by n ids gives n
    links. Values shared by very many rows are spread over several tasks.
    """
    # One entry for each choice of fields that would be enough on its own.
    choices = [
        F.when(
            F.forall(F.array(*chosen), lambda v: v.isNotNull() & (v != "")),
            F.struct(F.lit(i).alias("choice"), F.array(*chosen).alias("values")),
        )
        for i, chosen in enumerate(combinations(fields, at_least))
    ]
    rows = df.select(F.col(id_col).alias("a"), F.inline(F.array_compact(F.array(*choices)))).distinct()
    rows = stored_once(rows, "shared_values")
    lowest = rows.groupBy("choice", "values").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    lowest = stored_once(lowest.select(F.col("choice").alias("same_choice"), F.col("values").alias("same_values"), "b", "n"), "lowest_ids")
    linked = skew_split_join(
        rows, lowest, ["choice", "values"], ["same_choice", "same_values"], hot_key_rows=hot_key_rows, left_rows="n")
    links = stored_once(linked.where("a != b").select("a", "b").distinct(), "shared_links")
    return connected_components(links).select(F.col("node").alias(id_col), F.col("component").alias("group"))
