"""Entry points that run the license feed streams over the stored license table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from siteatlas.jobs import common
from siteatlas.session import input_files, work_dir
from siteatlas.sources.stages import is_folder, list_children, mark
from siteatlas.sources.tables import table_path
from siteatlas.streaming import license_feed as LF


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license table as a stream, whether it is one file or a folder of part files."""
    schema, path = common.inputs(spark, data_dir).business_licenses.schema, table_path(data_dir, "business_licenses")
    if is_folder(spark, path):
        return LF.read_license_stream(spark, path, schema, file_pattern="*.parquet")
    return LF.read_license_stream(spark, data_dir, schema, file_pattern=os.path.basename(path))


def _folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a stream keeps its state: as before while files are only added, anew once a known one is replaced or gone."""
    files = input_files(spark, table_path(data_dir, "business_licenses"))
    root = work_dir(spark, job, data_dir)
    runs = [name for name in list_children(spark, root) if name.startswith("run-")]
    latest = os.path.join(root, runs[-1]) if runs else None
    if latest is None or not set(list_children(spark, os.path.join(latest, "files"))) <= files:
        latest = os.path.join(root, f"run-{len(runs):06d}")
    # Noted before the stream reads them, so that a stopped run knows them too.
    for name in files:
        mark(spark, os.path.join(latest, "files", name))
    return latest


def license_feed_area_tagging(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the tagging stream to the end of its input and return the appended table."""
    inp = common.inputs(spark, data_dir)
    folder = out_dir or _folder(spark, "license_feed_area_tagging", data_dir)
    q = LF.tag_feed(_stream(spark, data_dir), common.winners(inp), inp.owner_matches, inp.community_areas, folder)
    q.awaitTermination()
    return spark.read.parquet(os.path.join(folder, "table"))


def license_feed_counts_by_area(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the counting stream to the end of its input and return the current counts."""
    inp = common.inputs(spark, data_dir)
    folder = out_dir or _folder(spark, "license_feed_counts_by_area", data_dir)
    q = LF.count_feed(_stream(spark, data_dir), common.winners(inp), inp.owner_matches, inp.community_areas, folder)
    q.awaitTermination()
    return LF.latest_counts(spark, folder)
