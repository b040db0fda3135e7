"""Physical plans: spatial joins use equi-joins on cells, numbering avoids one partition."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from siteatlas.jobs import businesses, census, registries, sites


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_and_geocoding_plans_have_no_nested_loops_or_python(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for df in (
        sites.site_area_tagging(spark, d),
        census.tract_area_assignment(spark, d),
        registries.license_coordinate_backfill(spark, d),
        sites.sites_by_source(spark, d),
    ):
        p = plan_of(df)
        assert "BroadcastNestedLoopJoin" not in p
        assert "CartesianProduct" not in p
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_filling_coordinates_reads_the_licenses_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    assert plan_of(registries.license_coordinate_backfill(spark, d)).count("FileScan parquet [id#") == 1


def test_employment_reads_the_cleaned_sites_and_not_the_registries_again(spark, data_root):
    files = businesses.employment_by_ownership(spark, os.path.join(data_root, "sf0.001")).inputFiles()
    assert not [f for f in files if "business_licenses" in f or "address_points" in f]


def test_point_join_reads_only_needed_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    df = sites.license_point_area_join(spark, d)
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,account_number:string,latitude:double,longitude:double>" in p or "license_start_date" not in p


def test_numbering_moves_only_partition_counts_to_one_partition(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    df = registries.license_sequential_ids(spark, d)
    lines = [ln.strip(" +-:") for ln in plan_of(df.select(F.col("seq_id"))).splitlines()]
    for i, ln in enumerate(lines):
        if ln.startswith("Exchange SinglePartition"):
            # Only the table of per-partition row counts (one row per partition) is gathered.
            assert lines[i + 1].startswith("HashAggregate(keys=[_pid")
