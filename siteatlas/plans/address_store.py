"""A stored address-to-point table that is kept current instead of rebuilt.

Geocoding is the slow part of building the site table, so answers are kept:
the store holds one row per normalized address ever asked for, with the
winning answer or NULLs for a miss. A refresh compares the providers' current
answers with the stored ones and appends only those that are new or have
changed, as a committed part with a version; the newest version of an address
counts. Parts are Spark outputs with a ``_SUCCESS`` marker; a part without one is an
interrupted refresh and is ignored and then overwritten, so a refresh
restarted after a stop, or rerun on the same input, never repeats a row.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.operators.geocode import ADDRESS_PARTS, lookup_addresses
from siteatlas.session import stored_once
from siteatlas.sources.stages import is_complete, list_children

STORE_COLUMNS = (*ADDRESS_PARTS, "lat", "long", "geo_method")
_SCHEMA = ("street string, city string, state string, postalcode string, lat double, long double, geo_method string, "
           "version int")


def committed_parts(spark: SparkSession, store_dir: str) -> list[str]:
    """Paths of the store's committed parts, oldest first."""
    names = [n for n in list_children(spark, store_dir) if n.startswith("part-")]
    paths = [os.path.join(store_dir, n) for n in names]
    return [p for p in paths if is_complete(spark, p)]


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """All stored answers (an empty table for a new store)."""
    parts = committed_parts(spark, store_dir)
    if not parts:
        return spark.createDataFrame([], _SCHEMA).drop("version")
    rows = spark.read.schema(_SCHEMA).parquet(*parts)
    newest = F.max_by(F.struct("lat", "long", "geo_method"), F.coalesce("version", F.lit(-1))).alias("answer")
    return rows.groupBy(*ADDRESS_PARTS).agg(newest).select(*ADDRESS_PARTS, "answer.*")


def _same(a: DataFrame, b: DataFrame, columns: tuple[str, ...]) -> Column:
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in columns])


def refresh_store(spark: SparkSession, store_dir: str, addresses: DataFrame, winners: DataFrame) -> DataFrame:
    """Add the answers that are new or differ from the stored ones, then return the whole store.

    ``addresses`` are distinct normalized addresses (see
    ``siteatlas.operators.geocode.distinct_addresses``); ``winners`` the
    current best answers per normalized address. A point that no provider gives
    any more becomes a miss.
    """
    parts, stored = committed_parts(spark, store_dir), read_store(spark, store_dir)
    answers = lookup_addresses(addresses, winners).select(*STORE_COLUMNS)
    # Stored before it is known whether there are any, so that the lookup runs once.
    new = stored_once(answers.join(stored, _same(answers, stored, STORE_COLUMNS), "left_anti"), "new_answers")
    if not new.isEmpty():
        new = new.withColumn("version", F.lit(len(parts)))
        new.write.mode("overwrite").parquet(os.path.join(store_dir, f"part-{len(parts):06d}"))
    return read_store(spark, store_dir)


def answers_for(store: DataFrame, addresses: DataFrame) -> DataFrame:
    """The stored answers of ``addresses`` only."""
    return store.join(addresses, _same(store, addresses, ADDRESS_PARTS), "left_semi")


def store_as_winners(store: DataFrame) -> DataFrame:
    """Stored answers that found a point, in the shape ``geocode`` expects."""
    return store.filter(F.col("lat").isNotNull() & F.col("long").isNotNull())
