"""Entry points that write tables as CSV or GeoJSON and return the rows written."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from siteatlas.jobs import common
from siteatlas.session import work_dir
from siteatlas.sources.csv import csv_sink
from siteatlas.sources.geojson import geojson_sink


def establishments_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the establishment list as headered CSV (NULL as NA), replacing earlier output."""
    rows = common.inputs(spark, data_dir).establishments
    folder = out_dir or work_dir(spark, "establishments_csv", data_dir)
    csv_sink(rows, os.path.join(folder, "csv"))
    return rows


def tracts_geojson(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the census tracts as GeoJSON features, replacing earlier output."""
    rows = common.inputs(spark, data_dir).census_tracts.select("geoid10", "geometry")
    folder = out_dir or work_dir(spark, "tracts_geojson", data_dir)
    geojson_sink(rows, os.path.join(folder, "geojson"), kind="polygon")
    return rows
