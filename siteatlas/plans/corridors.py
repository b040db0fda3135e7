"""Streets as places of business: how many sites stand on each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.operators.nearest import nearest_line_join
from siteatlas.session import stored_once

STREET = ("pre_dir", "street_name", "street_type")
# Ownership labels that count as Black-owned.
BLACK_OWNED_LABELS = ("confirmed", "likely")


def street_lines(segments: DataFrame) -> DataFrame:
    """The centerlines of every street; spellings that differ only in case are one street."""
    return segments.select("pre_dir", F.upper("street_name").alias("street_name"), "street_type", "geometry")


def sites_by_street(sites: DataFrame, segments: DataFrame) -> DataFrame:
    """Distinct sites per area and nearest street, and how many of them are Black-owned.

    The street is the one nearest to the site's point, whatever its address
    says. A site listed several times counts once in each of its areas.
    """
    # The join reads its points twice; repeated license rows are one site from here on.
    sites = stored_once(sites.select("community", "universe_id", "black_owned", "lon", "lat").distinct(), "street_sites")
    placed = nearest_line_join(sites, "lon", "lat", street_lines(segments), list(STREET))
    # A site is one row before it is counted, so that no exact distinct count gathers it again.
    once = placed.groupBy("community", *STREET, "universe_id").agg(
        F.bool_or(F.col("black_owned").isin(*BLACK_OWNED_LABELS)).alias("black"))
    return once.groupBy("community", *STREET).agg(
        F.count(F.lit(1)).alias("n_sites"), F.count_if("black").alias("n_black_owned"))
