"""The license feed gives the batch job's rows, and a restart repeats none."""

from __future__ import annotations

import os
import shutil

from siteatlas.jobs import common, feed, sites
from siteatlas.operators.geocode import best_answers
from siteatlas.streaming import license_feed as LF


def test_feed_matches_batch_and_resumes_without_repeats(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    lic = spark.read.parquet(os.path.join(d, "business_licenses.parquet"))
    # Two batches of files arrive; the second after a restart.
    lic.repartition(4).write.parquet(str(tmp_path / "all"))  # several files, so restarts resume mid-stream
    files = sorted(f for f in os.listdir(tmp_path / "all") if f.endswith(".parquet"))
    assert len(files) >= 2
    half = len(files) // 2
    inp = common.inputs(spark, d)
    answers = best_answers(inp.address_points)
    out = str(tmp_path / "out")
    for batch in (files[:half], files[half:]):
        for f in batch:
            shutil.copy(tmp_path / "all" / f, inbox / f)
        stream = LF.read_license_stream(spark, str(inbox), lic.schema, max_files=1)
        LF.tag_feed(stream, answers, inp.owner_matches, inp.community_areas, out).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "table"))
    want = sites.site_area_tagging(spark, d).filter("source = 'licenses'")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_counting_stream_keeps_counts_across_restarts(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    lic = spark.read.parquet(os.path.join(d, "business_licenses.parquet"))
    lic.repartition(4).write.parquet(str(tmp_path / "all"))  # several files, so restarts resume mid-stream
    files = sorted(f for f in os.listdir(tmp_path / "all") if f.endswith(".parquet"))
    assert len(files) >= 2
    half = len(files) // 2
    inp = common.inputs(spark, d)
    answers = best_answers(inp.address_points)
    out = str(tmp_path / "counts")
    for batch in (files[:half], files[half:]):
        for f in batch:
            shutil.copy(tmp_path / "all" / f, inbox / f)
        stream = LF.read_license_stream(spark, str(inbox), lic.schema, max_files=1)
        LF.count_feed(stream, answers, inp.owner_matches, inp.community_areas, out).awaitTermination()
    got = {r.community: r.n for r in LF.latest_counts(spark, out).collect()}
    tagged = sites.site_area_tagging(spark, d).filter("source = 'licenses'")
    want = {r.community: r["count"] for r in tagged.groupBy("community").count().collect()}
    assert got == want
    stored = spark.read.parquet(os.path.join(out, "table"))
    assert stored.select("batch_id").distinct().count() >= 2  # earlier batches stay readable


def test_a_folder_of_part_files_gives_the_rows_of_a_single_file(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    shutil.copytree(d, tmp_path / "data", ignore=lambda _, names: [n for n in names if n.startswith("business_licenses")])
    os.chmod(tmp_path / "data", 0o755)
    licenses = spark.read.parquet(os.path.join(d, "business_licenses.parquet"))
    licenses.repartition(3).write.parquet(str(tmp_path / "data" / "business_licenses.parquet"))
    for job in (feed.license_feed_area_tagging, feed.license_feed_counts_by_area):
        one = job(spark, d, str(tmp_path / job.__name__ / "one"))
        parts = job(spark, str(tmp_path / "data"), str(tmp_path / job.__name__ / "parts"))
        assert one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty() and not one.isEmpty()


def test_added_files_continue_a_feed_and_replaced_ones_start_it_anew(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    data = tmp_path / "data"
    shutil.copytree(d, data, ignore=lambda _, names: [n for n in names if n.startswith("business_licenses")])
    os.chmod(data, 0o755)
    spark.read.parquet(os.path.join(d, "business_licenses.parquet")).repartition(3).write.parquet(str(tmp_path / "all"))
    files = sorted(f for f in os.listdir(tmp_path / "all") if f.endswith(".parquet"))
    table = data / "business_licenses.parquet"
    table.mkdir()

    def run() -> tuple[int, str]:
        feed.license_feed_counts_by_area(spark, str(data)).collect()
        folder = feed._folder(spark, "license_feed_counts_by_area", str(data))
        return len(os.listdir(os.path.join(folder, "checkpoint", "commits"))), folder

    shutil.copy(tmp_path / "all" / files[0], table / files[0])
    first = run()
    shutil.copy(tmp_path / "all" / files[1], table / files[1])
    second = run()
    assert second[1] == first[1] and second[0] > first[0]
    got = {r.community: r.n for r in feed.license_feed_counts_by_area(spark, str(data)).collect()}
    want = sites.site_area_tagging(spark, str(data)).filter("source = 'licenses'").groupBy("community").count()
    assert got == {r.community: r["count"] for r in want.collect()}
    shutil.copy(tmp_path / "all" / files[2], table / files[1])
    assert run()[1] != first[1]
