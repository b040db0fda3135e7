"""The whole site-selection job with stored, restartable stages.

Stages are stored under the job's work folder in the shared checkpoint
location (see ``siteatlas.session``). A run stopped part way reuses every
completed stage when started again and produces the same files and rows as an
uninterrupted run. Geocoding answers are kept in an address store that is
refreshed, not rebuilt, on every run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteatlas.jobs import common
from siteatlas.jobs.sites import write_sites
from siteatlas.operators.geocode import best_answers, distinct_addresses
from siteatlas.plans import address_store as AS
from siteatlas.plans import census as C
from siteatlas.plans import registries as R
from siteatlas.plans import selection as Sel
from siteatlas.plans import universe as U
from siteatlas.session import input_state, stored_once, work_dir
from siteatlas.sources.csv import csv_sink
from siteatlas.sources.stages import StageStore
from siteatlas.sources.tables import INPUT_TABLES, Inputs, table_path


def addresses_to_geocode(inp: Inputs) -> DataFrame:
    """Normalized addresses of licenses lacking a latitude and of all certified firms."""
    lic = distinct_addresses(
        inp.business_licenses.filter(F.col("latitude").isNull()), "address", "city", "state", "zip_code"
    )
    firms = distinct_addresses(inp.certified_firms, "physical_address", "city", "state", "zip")
    return lic.unionByName(firms).distinct()


def refresh_address_store(spark: SparkSession, inp: Inputs, store_dir: str) -> DataFrame:
    """Bring the store up to date and return the answers of the addresses that the inputs hold now."""
    # The refresh and the choice of answers both need them; the registries are read and normalized once.
    addresses = stored_once(addresses_to_geocode(inp), "addresses")
    return AS.answers_for(AS.refresh_store(spark, store_dir, addresses, best_answers(inp.address_points)), addresses)


def geocode_store_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring the stored address-to-point table up to date and return it."""
    inp = common.inputs(spark, data_dir)
    folder = store_dir or os.path.join(work_dir(spark, "address_store", data_dir), "store")
    return refresh_address_store(spark, inp, folder)


def site_selection_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registries and census tables to both exports and the per-source counts.

    Writes, under ``out_dir``: the universe export (CSV and GeoJSON), the
    community profile (Parquet and CSV) and the selected sites (CSV and
    GeoJSON). Returns the number of selected sites per source.
    """
    root = out_dir or work_dir(spark, "site_selection_run", data_dir)
    store = StageStore(spark, root, input_state(spark, *[table_path(data_dir, t) for t in INPUT_TABLES]))
    inp = common.inputs(spark, data_dir)

    answers = AS.store_as_winners(refresh_address_store(spark, inp, os.path.join(root, "address_store")))
    # Certified firms and licenses both count these answers and look addresses up in them.
    answers = stored_once(answers, "answers")
    lookup = common.lookup(inp)
    # Numbered registries are stored so their ids never change on a restart.
    certified = store.stage("certified_sites", lambda: R.certified_sites(inp.certified_firms, lookup, answers))
    survey = store.stage("field_survey_sites", lambda: R.field_survey_sites(inp.field_survey))
    licenses = R.license_sites(R.license_backfill(inp.business_licenses, answers), inp.owner_matches)
    establishments = R.establishment_sites(inp.establishments, lookup)
    universe = store.stage(
        "universe", lambda: U.business_universe(certified, licenses, establishments, survey)
    )
    store.export("universe_export", lambda p: write_sites(universe, p))

    profile = store.stage(
        "community_profile",
        lambda: C.community_profile(
            C.tract_profile(inp.census_tracts, inp.acs_estimates, inp.community_areas), inp.community_areas
        ),
    )
    store.export("community_profile_csv", lambda p: csv_sink(profile.drop("geometry"), p))

    selected = store.stage(
        "selected_sites",
        lambda: Sel.selected_sites(
            U.tag_areas(universe, inp.community_areas), C.majority_areas(profile), inp.community_areas
        ),
    )
    store.export("selected_sites_export", lambda p: write_sites(selected, p))
    return store.stage("sites_by_source", lambda: Sel.count_by(selected, ["source"]))
