"""Size-checked broadcast and the hot-key split join give the plain join's rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from siteatlas.operators.joins import broadcast_if_bounded, has_at_most, skew_split_join
from siteatlas.plans.registries import match_accounts


def _brute_join(left, right, how):
    out = []
    for lrow in left:
        hits = [rrow for rrow in right if rrow[0] == lrow[1]]  # NULL matches NULL here
        if hits:
            out.extend(lrow + rrow for rrow in hits)
        elif how == "left":
            out.append(lrow + (None, None))
    return Counter(out)


def _rows(df, *cols):
    return Counter(map(tuple, df.select(*cols).collect()))


def _tables(spark):
    # Made-up accounts: "chain" holds most rows (with exact copies), "twice" is
    # listed two times on the right, NULL keys on both sides, "lonely" unlisted.
    left = [(f"l{i}", "chain") for i in range(60)] + [("copy", "chain")] * 5
    left += [("a", "twice"), ("b", "single"), ("c", None), ("d", "lonely"), ("e", "twice")]
    right = [("chain", "strong"), ("twice", "weak"), ("twice", "strong"), ("single", "weak"), (None, "odd")]
    ldf = spark.createDataFrame(left, "id string, acct string").repartition(3)
    rdf = spark.createDataFrame(right, "racct string, label string")
    return left, right, ldf, rdf


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_split_join_matches_brute_force(spark, how):
    left, right, ldf, rdf = _tables(spark)
    got = skew_split_join(ldf, rdf, "acct", "racct", how, hot_key_rows=10, salt_buckets=4)
    assert got.columns == ["id", "acct", "racct", "label"]
    assert Counter(map(tuple, got.collect())) == _brute_join(left, right, how)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "_lsalt" in plan  # the hot account took the salted branch


def test_hot_keys_are_found_from_a_known_number_of_rows(spark):
    left, _, ldf, _ = _tables(spark)
    counted = ldf.groupBy(F.col("acct").alias("racct")).agg(F.count(F.lit(1)).alias("n"))
    got = skew_split_join(ldf, counted, "acct", "racct", hot_key_rows=10, salt_buckets=4, left_rows="n")
    known = Counter(acct for _, acct in left)
    assert Counter(map(tuple, got.collect())) == Counter((i, acct, acct, known[acct]) for i, acct in left)
    assert "_lsalt" in got._jdf.queryExecution().analyzed().toString()


def test_skew_split_join_without_hot_keys_is_the_plain_join(spark):
    left, right, ldf, rdf = _tables(spark)
    got = skew_split_join(ldf, rdf, "acct", "racct", "inner", hot_key_rows=1000)
    assert Counter(map(tuple, got.collect())) == _brute_join(left, right, "inner")


def test_match_accounts_takes_the_split_join_when_the_list_is_large(spark):
    left, right, ldf, rdf = _tables(spark)
    lic = ldf.withColumnRenamed("acct", "account_number")
    matches = rdf.select(
        F.col("racct").alias("account_number"), F.col("label").alias("match_label"), F.lit(1.0).alias("match_score")
    )
    big = match_accounts(lic, matches, max_broadcast_rows=0, hot_key_rows=10)
    small = match_accounts(lic, matches)
    assert _rows(big, "id", "account_number", "match_label") == _rows(small, "id", "account_number", "match_label")
    assert sum(_rows(big, "id").values()) == sum(_brute_join(left, right, "inner").values())


def test_broadcast_only_behind_a_proven_bound(spark):
    df = spark.range(10)
    assert has_at_most(df, 10) and not has_at_most(df, 9)
    _, small = broadcast_if_bounded(df, 9)
    assert not small
    _, small = broadcast_if_bounded(df.filter("id < 3"), 5, bound_by=spark.range(5))
    assert small


def test_owner_match_join_on_the_odd_tables(spark, data_root):
    d = os.path.join(data_root, "odd")
    lic = spark.read.parquet(os.path.join(d, "business_licenses.parquet")).select("id", "account_number")
    matches = spark.read.parquet(os.path.join(d, "owner_matches.parquet"))
    split = match_accounts(lic, matches, max_broadcast_rows=0, hot_key_rows=1)
    plain = match_accounts(lic, matches)
    cols = ("id", "account_number", "match_label", "match_score")
    assert _rows(split, *cols) == _rows(plain, *cols)


def test_geocode_shuffle_path_matches_broadcast_path(spark, data_root):
    from siteatlas.operators.geocode import best_answers, geocode

    d = os.path.join(data_root, "odd")
    lic = spark.read.parquet(os.path.join(d, "business_licenses.parquet"))
    answers = spark.read.parquet(os.path.join(d, "address_points.parquet"))
    winners = best_answers(answers)
    args = (lic.select("id", "address", "city", "state", "zip_code", "latitude"), "address", "city", "state", "zip_code", winners)
    when = F.col("latitude").isNull()
    small = geocode(*args, when=when)
    split = geocode(*args, when=when, max_broadcast_rows=0, hot_address_rows=1)
    bounded = geocode(*args, when=when, winners_bound=answers)
    cols = ("id", "city", "lat", "long", "geo_method")
    assert _rows(split, *cols) == _rows(small, *cols) == _rows(bounded, *cols)
    assert split.count() == lic.count()


def test_sessions_carry_the_settings_salted_joins_rely_on(spark):
    from siteatlas.session import RECOMMENDED_CONF

    for key, value in RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value, key


def test_hot_keys_are_split_however_many_there_are(spark):
    left = spark.range(3000).selectExpr("id % 30 AS k", "id AS v")
    right = spark.range(30).selectExpr("id AS rk", "id * 2 AS w")
    got = skew_split_join(left, right, "k", "rk", "inner", hot_key_rows=20, salt_buckets=2, max_hot_keys=5)
    assert got.exceptAll(left.join(right, left.k == right.rk)).isEmpty() and got.count() == 3000
    assert "_lsalt" in got._jdf.queryExecution().analyzed().toString()
