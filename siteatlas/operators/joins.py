"""Join helpers: broadcast only behind a proven size bound, salt hot keys otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row limit under which a derived side table may be broadcast. The check is a
# plain count: each partition sends one number.
DEFAULT_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows."""
    return df.count() <= max_rows


def broadcast_if_bounded(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound_by: DataFrame | None = None
) -> tuple[DataFrame, bool]:
    """Hint a broadcast only when the table is proven small enough.

    The proof counts ``bound_by`` when given (a table ``df`` cannot have more
    rows than, such as the stored table it filters) and ``df`` itself
    otherwise. Returns the (possibly hinted) table and whether it will be
    broadcast. When the bound is not met, the table is returned unchanged and
    Spark plans a shuffle join, which adaptive execution may still convert or
    split.
    """
    if has_at_most(bound_by if bound_by is not None else df, max_rows):
        return F.broadcast(df), True
    return df, False


def salt_column(buckets: int | Column) -> Column:
    """A salt in ``0..buckets-1`` that spreads rows of one key evenly.

    Consecutive rows of a partition get consecutive salts, so even a key made
    of identical repeated rows is split across all buckets.
    """
    return F.pmod(F.monotonically_increasing_id(), buckets if isinstance(buckets, Column) else F.lit(buckets)).cast("int")


def replicate(df: DataFrame, buckets: int, name: str = "_salt") -> DataFrame:
    """One copy of every row per salt value, for the small side of a salted join."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))


# A key with more rows than this on the large side counts as hot: more than a
# comfortable amount of work for one task of a shuffle join.
DEFAULT_HOT_KEY_ROWS = 1_000_000
# Hot keys are at most (rows / hot threshold), so their list is short; it is
# counted before it is broadcast, and joined by a shuffle beyond this length.
DEFAULT_MAX_HOT_KEYS = 100_000


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    cond = None
    for lk, rk in pairs:
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return cond


def skew_split_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str | list[str],
    right_key: str | list[str],
    how: str = "inner",
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    salt_buckets: int = 64,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    condition: Column | None = None,
    left_rows: str | None = None,
) -> DataFrame:
    """Null-safe equi-join that splits the hot keys of ``left`` over many tasks.

    Keys holding more than ``hot_key_rows`` rows of ``left`` are found with a
    partial aggregate over the key columns alone, and flagged on both sides
    by a lookup of that short list. A hot key gets one salt for every
    ``hot_key_rows`` of its rows, and at least ``salt_buckets``; its rows meet
    as many copies of only the matching ``right`` rows. All other rows keep
    salt 0 and are not copied. One shuffle join on key and salt then gives
    no task more than its share of a key, whatever the key's size. ``how`` is ``"inner"`` or
    ``"left"``; ``condition``, if given, is ANDed to the key equality and must
    name columns unambiguously. Output: the columns of ``left`` then those of
    ``right``; the rows are those of the plain join.

    If ``right`` has one row for every key and a column with the number of
    ``left`` rows that have this key, name it in ``left_rows``: ``left`` is then
    not counted again.

    A streaming ``left`` and one without hot keys take the plain join. The
    list of hot keys is broadcast up to ``max_hot_keys`` of them.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how}")
    lkeys = [left_key] if isinstance(left_key, str) else list(left_key)
    rkeys = [right_key] if isinstance(right_key, str) else list(right_key)
    if len(lkeys) != len(rkeys):
        raise ValueError("left and right key lists differ in length")
    pairs = list(zip(lkeys, rkeys))

    def on(a: DataFrame, b: DataFrame, more: Column | None = None) -> Column:
        c = _null_safe_on(a, b, pairs)
        c = c if more is None else c & more
        return c if condition is None else c & condition

    if left.isStreaming:
        # A stream cannot be counted ahead of time; each micro-batch joins the
        # static side directly.
        return left.join(right, on(left, right), how)
    hot_names = [f"_hot{i}" for i in range(len(lkeys))]
    if left_rows is None:
        counts = left.groupBy(*[F.col(k).alias(h) for k, h in zip(lkeys, hot_names)]).agg(F.count(F.lit(1)).alias("_n"))
    else:
        counts = right.select(*[F.col(k).alias(h) for k, h in zip(rkeys, hot_names)], F.col(left_rows).alias("_n"))
    salts = F.greatest(F.lit(salt_buckets), F.ceil(F.col("_n") / max(hot_key_rows, 1))).cast("int")
    hot = counts.filter(F.col("_n") > hot_key_rows).select(*hot_names, salts.alias("_salts"))
    n_hot = hot.count()
    if n_hot == 0:
        return left.join(right, on(left, right), how)
    if n_hot <= max_hot_keys:
        hot = F.broadcast(hot)

    def flagged(df: DataFrame, keys: list[str]) -> DataFrame:
        j = df.join(hot, _null_safe_on(df, hot, list(zip(keys, hot_names))), "left")
        return j.drop(*hot_names).withColumn("_salts", F.coalesce(F.col("_salts"), F.lit(1)))

    # One pass per side: hot rows of ``left`` spread over the salts, the
    # others keep salt 0; ``right`` rows of hot keys are copied once per salt,
    # the others stay single. One shuffle join on key and salt does the rest.
    salted_left = flagged(left, lkeys).withColumn("_lsalt", salt_column(F.col("_salts"))).drop("_salts")
    every_salt = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    copied_right = flagged(right, rkeys).withColumn("_rsalt", every_salt).drop("_salts")
    same_salt = salted_left["_lsalt"] == copied_right["_rsalt"]
    out = salted_left.join(copied_right, on(salted_left, copied_right, same_salt), how)
    return out.drop("_lsalt", "_rsalt")
