"""Relational operators: first row per key, global numbering, audits, pivots, unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.operators.joins import skew_split_join
from siteatlas.session import stored_once


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dedupe_keep_first(df: DataFrame, keys: list[str], order_by: list[Column | str]) -> DataFrame:
    """Keep one whole row per key: the first by ``order_by`` (ascending).

    NULL key values compare equal to each other. Implemented as a grouped
    ``min_by``, which Spark aggregates partially before the shuffle, so a key
    holding a large share of the rows costs no more than any other.
    The order should make rows unique (end it with a row id), else the winner
    among exact ties is any one of them.
    """
    cols = df.columns
    order = F.struct(*[_col(c).alias(f"_o{i}") for i, c in enumerate(order_by)])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def sequential_id(
    df: DataFrame,
    order_by: list[Column],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number every row 1..N in one global order, without a single-partition step.

    The rows are range-partitioned and sorted on ``order_by`` plus an arbitrary
    final tie-breaker (so even one repeated key value is spread over many
    partitions) and tagged with their partition and position. That split is
    written once as a Parquet table in the shared checkpoint folder: range
    bounds are sampled, so it must be frozen before it is used twice, and a
    written table (unlike ``DataFrame.checkpoint``) computes the input only
    once. Per-partition row counts (one row per partition) then give each
    partition its offset.

    ``order_by`` should fully order rows that differ; rows equal on it are
    numbered in an arbitrary order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    order = [*order_by, F.col("_tiebreak").asc()]
    ranged = (
        df.withColumn("_tiebreak", F.monotonically_increasing_id())
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    frozen = stored_once(ranged, "sequential_id")
    counts = frozen.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # ``offsets`` has one row per partition, so broadcasting it is bounded.
    numbered = frozen.join(F.broadcast(offsets), "_pid")
    return numbered.select(
        (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(id_col), *[F.col(c) for c in cols]
    )


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "dupes") -> DataFrame:
    """Every row whose key occurs at least twice, with the key's row count.

    An audit: nothing is removed. Counting is a partial aggregate, so a hot key
    is reduced before the shuffle; only the duplicated keys are joined back,
    and the rows of a key holding a large share of the table are salted over
    many tasks for that join.
    """
    renamed = {k: f"_dk{i}" for i, k in enumerate(keys)}
    counts = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) >= 2)
        .withColumnsRenamed(renamed)
    )
    joined = skew_split_join(df, counts, list(renamed), list(renamed.values()), "inner")
    return joined.select(*df.columns, count_col)


def pivot_wide(
    df: DataFrame,
    id_cols: list[str],
    name_col: str,
    value_col: str,
    names: dict[str, str],
) -> DataFrame:
    """Long to wide: one row per id, one column per chosen name.

    ``names`` maps a value of ``name_col`` to its output column. Rows of other
    names are ignored; an id with no rows of a chosen name gets NULL there; two
    rows for one id and name raise an error rather than being silently merged.
    """
    rows = df.filter(F.col(name_col).isin(list(names)))
    aggs = []
    for value, out in names.items():
        hit = F.col(name_col) == F.lit(value)
        n = F.count(F.when(hit, F.lit(1)))
        v = F.max(F.when(hit, F.col(value_col)))
        msg = F.concat(F.lit(f"two rows for one id and {name_col} = {value}"))
        aggs.append(F.when(n > 1, F.raise_error(msg)).otherwise(v).cast("double").alias(out))
    return rows.groupBy(*id_cols).agg(*aggs)


def union_widening(frames: list[DataFrame]) -> DataFrame:
    """Stack tables matched by column name; columns missing from one are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def group_count(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per group (NULL is a group of its own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
