"""Stored stages are reused after a restart; the address store never repeats rows."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from siteatlas.jobs.run import refresh_address_store, site_selection_run
from siteatlas.jobs.sites import sites_by_source
from siteatlas.operators.geocode import best_answers, distinct_addresses
from siteatlas.plans.address_store import answers_for, committed_parts, refresh_store
from siteatlas.sources.stages import StageStore
from siteatlas.sources.tables import Inputs

ANSWERS = "provider string, street string, city string, state string, postalcode string, lat double, long double"


def test_stage_is_computed_once_and_reused(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    calls = []

    def compute():
        calls.append(1)
        return spark.range(5)

    assert store.stage("numbers", compute).count() == 5
    assert store.stage("numbers", compute).count() == 5
    assert len(calls) == 1
    os.remove(os.path.join(tmp_path, "numbers", "_SUCCESS"))  # as if the first write had been cut off
    assert store.stage("numbers", compute).count() == 5
    assert len(calls) == 2


def test_address_store_adds_only_new_addresses(spark, tmp_path):
    answers = best_answers(spark.createDataFrame(
        [("census", "1 MAIN ST", "CHICAGO", "IL", "60615", 41.0, -87.0), ("osm", "2 OAK", "CHICAGO", "IL", None, 40.0, -86.0)],
        ANSWERS))
    first = spark.createDataFrame([("1 Main St", "Chicago", "IL", "60615"), ("9 NONE", "CHICAGO", "IL", None)],
                                  "a string, c string, s string, z string")
    second = spark.createDataFrame([("1 MAIN ST.", "CHICAGO", "IL", "60615-1"), ("2 Oak", "Chicago", "IL", None), (None, "X", "Y", "Z")],
                                   "a string, c string, s string, z string")
    folder = str(tmp_path / "store")
    s1 = refresh_store(spark, folder, distinct_addresses(first, "a", "c", "s", "z"), answers)
    assert s1.count() == 2
    s2 = refresh_store(spark, folder, distinct_addresses(second, "a", "c", "s", "z"), answers)
    s3 = refresh_store(spark, folder, distinct_addresses(second, "a", "c", "s", "z"), answers)
    rows = sorted((r.street, r.geo_method or "") for r in s3.collect())
    assert rows == [("1 MAIN ST", "census"), ("2 OAK", "osm"), ("9 NONE", "")]
    assert s2.count() == 3 and len(committed_parts(spark, folder)) == 2


def test_changed_inputs_are_computed_again_and_exports_reused(spark, tmp_path):
    calls = []

    def write(path):
        calls.append(path)
        spark.range(1).write.mode("overwrite").parquet(os.path.join(path, "csv"))

    for state in ("a", "a", "b", "a"):
        StageStore(spark, str(tmp_path), state).export("sites", write)
    assert len(calls) == 3


def test_an_address_that_missed_is_found_after_a_provider_answers(spark, tmp_path):
    asked = distinct_addresses(
        spark.createDataFrame([("1 Main St", "Chicago", "IL", "60615")], "a string, c string, s string, z string"), "a", "c", "s", "z")
    none = best_answers(spark.createDataFrame([], ANSWERS))
    later = best_answers(spark.createDataFrame([("osm", "1 MAIN ST", "CHICAGO", "IL", "60615", 41.0, -87.0)], ANSWERS))
    folder = str(tmp_path / "store")
    assert [r.lat for r in refresh_store(spark, folder, asked, none).collect()] == [None]
    assert [r.lat for r in refresh_store(spark, folder, asked, later).collect()] == [41.0]


def test_stored_points_follow_the_providers(spark, tmp_path):
    asked = distinct_addresses(
        spark.createDataFrame([("1 Main St", "Chicago", "IL", "60615")], "a string, c string, s string, z string"), "a", "c", "s", "z")
    osm = ("osm", "1 MAIN ST", "CHICAGO", "IL", "60615", 41.0, -87.0)
    census = ("census", "1 MAIN ST", "CHICAGO", "IL", "60615", 42.0, -88.0)
    folder, found = str(tmp_path / "store"), []
    for answers in ([osm], [osm, census], [osm, census], [osm], []):
        store = refresh_store(spark, folder, asked, best_answers(spark.createDataFrame(answers, ANSWERS)))
        found += [(r.lat, r.geo_method) for r in store.collect()]
    assert found == [(41.0, "osm"), (42.0, "census"), (42.0, "census"), (41.0, "osm"), (None, None)]
    assert len(committed_parts(spark, folder)) == 4
    assert answers_for(store, asked.filter("street = 'x'")).isEmpty() and answers_for(store, asked).count() == 1


def test_current_answers_do_not_read_the_registries_again(spark, data_root, tmp_path):
    inp = Inputs(spark, os.path.join(data_root, "odd"))
    answers = refresh_address_store(spark, inp, str(tmp_path / "store"))
    assert not answers.isEmpty()
    assert not [f for f in answers.inputFiles() if "business_licenses" in f or "certified_firms" in f]


def test_run_follows_replaced_inputs(spark, data_root, tmp_path):
    data = tmp_path / "data"
    shutil.copytree(os.path.join(data_root, "odd"), data)
    os.chmod(data, 0o755)
    first = {r.source: r.n for r in site_selection_run(spark, str(data), str(tmp_path / "out")).collect()}
    path = str(data / "field_survey.parquet")
    fewer = spark.read.parquet(path).limit(5).toPandas()
    os.chmod(path, 0o644)
    fewer.to_parquet(path)
    # The only provider left moves every address to one spot.
    path = str(data / "address_points.parquet")
    moved = spark.read.parquet(path).filter("provider = 'osm' and lat is not null").withColumns({"lat": F.lit(41.8), "long": F.lit(-87.7)}).toPandas()
    os.chmod(path, 0o644)
    moved.to_parquet(path)
    again = {r.source: r.n for r in site_selection_run(spark, str(data), str(tmp_path / "out")).collect()}
    assert again == {r.source: r.n for r in sites_by_source(spark, str(data)).collect()}
    assert first != again
