"""Business licenses as a stream: backfill, match to owners, tag with areas.

New license files arriving in a folder are read with Structured Streaming.
Each row goes through the same steps as the batch job: keep in-city rows,
fill a missing latitude from the stored geocoding answers, drop rows still
without a point, join the owner-match list and tag the point with the
community areas containing it. The lookups (answers, matches, areas) are
static tables joined to the stream; the area cell index is broadcast after a
size check.

Two sinks:

* ``tag_feed`` appends the tagged site rows to a Parquet table. The file
  sink and its checkpoint make the output exactly-once: a query restarted
  after a stop resumes from the checkpoint without losing or repeating rows.
* ``count_feed`` keeps a running count per area as streaming state (stored in
  the checkpoint, so it survives restarts). Late rows still count: there is no
  event-time window, so nothing is ever closed. Each trigger replaces the
  stored count table with the complete, updated counts; the table has one
  row per area, so it stays small.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siteatlas.operators.geocode import geocode
from siteatlas.plans import registries as R
from siteatlas.plans import universe as U

FEED_COLUMNS = (*U.UNIVERSE_COLUMNS, "community")


def feed_sites(licenses: DataFrame, winners: DataFrame, matches: DataFrame, areas: DataFrame) -> DataFrame:
    """Tagged universe rows of matched, located in-city licenses; works on streams and tables."""
    rows = R.in_city_licenses(licenses)
    geo = geocode(
        rows, "address", "city", "state", "zip_code", winners, "_glat", "_glong", "_gmethod",
        when=F.col("latitude").isNull(),
    )
    geo = geo.withColumn("latitude", F.coalesce(F.col("latitude"), F.col("_glat"))).withColumn(
        "longitude", F.coalesce(F.col("longitude"), F.col("_glong"))
    )
    sites = R.license_sites(R.located(geo), matches)
    return U.tag_areas(U.label_universe(sites), areas).select(*FEED_COLUMNS)


def read_license_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_pattern: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream of license rows from Parquet files appearing in ``folder``.

    ``file_pattern`` (a glob on file names) limits the stream to matching
    files; ``max_files`` caps the files taken per micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def tag_feed(stream: DataFrame, winners: DataFrame, matches: DataFrame, areas: DataFrame, out_dir: str):
    """Start the tagging stream; appends to ``out_dir/table``, checkpoints in ``out_dir/checkpoint``.

    Returns the started query; it processes what is available and stops.
    """
    rows = feed_sites(stream, winners, matches, areas)
    return (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start(os.path.join(out_dir, "table"))
    )


def count_feed(stream: DataFrame, winners: DataFrame, matches: DataFrame, areas: DataFrame, out_dir: str):
    """Start the counting stream; every micro-batch stores the complete counts under ``out_dir/table``.

    The per-area counts are streaming state kept in ``out_dir/checkpoint``,
    so they survive restarts. Each micro-batch writes the whole current table
    (one row per area) into its own ``batch_id`` partition; a replayed batch
    replaces only its own partition, and earlier batches stay readable while
    a new one is written. ``latest_counts`` reads the newest batch.
    """
    counts = feed_sites(stream, winners, matches, areas).groupBy("community").agg(F.count(F.lit(1)).alias("n"))
    table = os.path.join(out_dir, "table")

    def store(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table)
        )

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts of the newest stored micro-batch of ``count_feed``: community, n."""
    stored = spark.read.parquet(os.path.join(out_dir, "table"))
    newest = stored.agg(F.max("batch_id").alias("batch_id"))
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    return stored.join(F.broadcast(newest), "batch_id", "left_semi").select("community", "n")
