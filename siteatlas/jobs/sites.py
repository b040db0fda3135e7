"""Entry points for the site universe, its placement in areas and the selection."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.jobs import common
from siteatlas.plans import access
from siteatlas.plans import audits as A
from siteatlas.plans import census as C
from siteatlas.plans import corridors
from siteatlas.plans import registries as R
from siteatlas.plans import selection as Sel
from siteatlas.plans import universe as U
from siteatlas.session import work_dir
from siteatlas.sources.csv import csv_sink
from siteatlas.sources.geojson import geojson_sink
from siteatlas.sources.raw_files import read_raw_table
from siteatlas.sources.tables import Inputs


def business_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four cleaned registries stacked into one labeled site table."""
    return common.universe(common.inputs(spark, data_dir))


def universe_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe rows whose universe_id repeats, with the count."""
    return A.universe_id_audit(common.universe(common.inputs(spark, data_dir)))


def write_sites(sites: DataFrame, folder: str, with_csv: bool = True) -> None:
    """Export sites as CSV (without geometry, NULL as NA) and as GeoJSON points, replacing earlier output."""
    if with_csv:
        csv_sink(sites.drop("geometry"), os.path.join(folder, "csv"))
    geojson_sink(sites, os.path.join(folder, "geojson"), kind="point")


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write once and read back, so exports and the result share one computation."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def universe_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the universe as CSV and GeoJSON and return its rows."""
    folder = out_dir or work_dir(spark, "universe_export", data_dir)
    rows = _stored(spark, common.universe(common.inputs(spark, data_dir)), os.path.join(folder, "table"))
    write_sites(rows, folder)
    return rows


def site_area_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every universe site with the community areas containing it."""
    return common.tagged_universe(common.inputs(spark, data_dir))


def border_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe sites lying in two or more areas at once."""
    return U.border_sites(common.tagged_universe(common.inputs(spark, data_dir)))


def unplaced_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe sites in no community area."""
    tagged = common.tagged_universe(common.inputs(spark, data_dir))
    return tagged.filter(F.col("community").isNull()).select(*U.UNIVERSE_COLUMNS)


def sites_by_area_and_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site counts per community area and source."""
    return Sel.count_by(common.tagged_universe(common.inputs(spark, data_dir)), ["community", "source"])


def sites_by_area_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site counts per community area and ownership label."""
    return Sel.count_by(common.tagged_universe(common.inputs(spark, data_dir)), ["community", "black_owned"])


def license_accounts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct matched license accounts and licenses per community area."""
    inp = common.inputs(spark, data_dir)
    sites = R.license_sites(R.license_backfill(inp.business_licenses, common.winners(inp)), inp.owner_matches)
    sites = sites.withColumn("lon", F.col("geometry.x")).withColumn("lat", F.col("geometry.y"))
    tagged = U.tag_areas(sites.select("account_number", "license_id", "lon", "lat"), inp.community_areas)
    return Sel.license_accounts_by_area(tagged)


def sector_mix_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """NAICS-coded sites per community area and two-character sector."""
    return Sel.sector_mix(common.tagged_universe(common.inputs(spark, data_dir)))


def license_point_area_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located license row (any city) with the areas containing its point."""
    inp = common.inputs(spark, data_dir)
    lic = R.located(inp.business_licenses).select("id", "account_number", "longitude", "latitude")
    return U.tag_areas(lic, inp.community_areas, x="longitude", y="latitude")


def field_survey_area_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located field-survey place with the areas containing it."""
    inp = common.inputs(spark, data_dir)
    places = R.located(inp.field_survey, "lat", "lng").select("row_id", "lng", "lat")
    return U.tag_areas(places, inp.community_areas, x="lng", y="lat").select("row_id", "community")


def _selected(inp) -> DataFrame:
    return Sel.selected_sites(common.tagged_universe(inp), common.majority_areas(inp), inp.community_areas)


def selected_sites(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sites in majority-Black areas, exported as CSV and GeoJSON; returns the rows."""
    folder = out_dir or work_dir(spark, "selected_sites", data_dir)
    rows = _stored(spark, _selected(common.inputs(spark, data_dir)), os.path.join(folder, "table"))
    write_sites(rows, folder)
    return rows


def sites_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of selected sites per source registry."""
    return Sel.count_by(_selected(common.inputs(spark, data_dir)), ["source"])


def site_selection_from_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """From raw CSV and GeoJSON files to the exported universe and selection; returns the selected sites per source.

    ``universe`` and ``selected_sites`` are written under ``out_dir`` as CSV and
    GeoJSON, replacing earlier output.
    """
    out = out_dir or work_dir(spark, "site_selection_from_files", folder)
    inp = Inputs(spark, folder, read_raw_table)
    universe = _stored(spark, common.universe(inp), os.path.join(out, "universe", "table"))
    write_sites(universe, os.path.join(out, "universe"))
    tagged = U.tag_areas(universe, inp.community_areas)
    selected = Sel.selected_sites(tagged, common.majority_areas(inp), inp.community_areas)
    selected = _stored(spark, selected, os.path.join(out, "selected_sites", "table"))
    write_sites(selected, os.path.join(out, "selected_sites"))
    return Sel.count_by(selected, ["source"])


def selected_sites_by_area_and_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected site counts per majority-Black area and source."""
    return Sel.count_by(_selected(common.inputs(spark, data_dir)), ["community", "source"])


def license_activity_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected license rows per area and license type, with distinct licenses."""
    sel = _selected(common.inputs(spark, data_dir)).filter(F.col("source") == "licenses")
    return sel.groupBy("community", F.col("biz_activity_label").alias("license_description")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("universe_id").alias("n_licenses")
    )


def match_labels_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected license rows per area and owner-match strength."""
    sel = _selected(common.inputs(spark, data_dir)).filter(F.col("source") == "licenses")
    return Sel.count_by(sel, ["community", "match_label"])


def site_density_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites per thousand residents in each community area."""
    inp = common.inputs(spark, data_dir)
    return Sel.site_density(common.community_profile(inp), common.tagged_universe(inp))


def business_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets on which the selected sites stand: sites per majority-Black area and nearest street."""
    inp = common.inputs(spark, data_dir)
    return corridors.sites_by_street(_selected(inp), inp.street_segments)


def service_access_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the residents of each area live from the nearest grocery, pharmacy and every other kind of place."""
    inp = common.inputs(spark, data_dir)
    places = R.located(R.open_places(inp.field_survey), "lat", "lng")
    places = places.select("placesubtype", F.col("lng").alias("lon"), "lat")
    return access.access_by_area(common.tract_profile(inp), places)


def site_selection_by_survey(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    survey: str | None = None,
    state: str | None = None,
    county: str | None = None,
) -> DataFrame:
    """Selected sites per source for each survey year, survey, state and county, or for the given ones.

    Sites are placed and tracts assigned once for all of them; what differs is
    only which areas have a Black majority.
    """
    inp = common.inputs(spark, data_dir)
    per_area = Sel.count_by(common.tagged_universe(inp), ["community", "source"])
    majority = C.majority_areas_by_survey(
        inp.acs_estimates, C.tract_assignment(inp.census_tracts, inp.community_areas), year, survey, state, county)
    return majority.join(per_area, "community").groupBy(*C.SURVEY_KEYS, "source").agg(F.sum("n").alias("n"))
