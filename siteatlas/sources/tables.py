"""Read the job's input tables from a folder of Parquet files."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Input tables of the site-selection job, by name.
REGISTRY_TABLES = ("certified_firms", "field_survey", "establishments", "business_licenses")
LOOKUP_TABLES = ("industry_codes", "owner_matches", "address_points")
GEOGRAPHY_TABLES = ("community_areas", "census_tracts")
CENSUS_TABLES = ("acs_estimates", "census_variables")
INPUT_TABLES = REGISTRY_TABLES + LOOKUP_TABLES + GEOGRAPHY_TABLES + CENSUS_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir`` (``{name}.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Inputs:
    """Lazy access to the input tables of one folder: ``Inputs(spark, d).business_licenses``.

    ``read`` is called once for each table that is used.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, read: Callable[[SparkSession, str, str], DataFrame] = read_table
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._read = read
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = self._read(self.spark, self.data_dir, name)
        return self._tables[name]
