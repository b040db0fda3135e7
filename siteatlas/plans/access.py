"""How far residents live from the places they need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.operators.great_circle import nearest_of_each_kind
from siteatlas.operators.spatial import polygon_centers
from siteatlas.session import stored_once


def access_by_area(profile: DataFrame, places: DataFrame) -> DataFrame:
    """Mean distance in km from each area's residents, and its Black residents, to the nearest place of every kind.

    ``profile`` holds the tracts with their area and residents, ``places`` have
    ``placesubtype``, ``lon`` and ``lat``. All residents of a tract count as
    living at its center. Tracts without a number of residents are left out of
    that mean, which is NULL where nobody lives.
    """
    tracts = stored_once(profile.select("geoid", "community", "total_population", "black_population", "geometry"), "access_tracts")
    distances = nearest_of_each_kind(polygon_centers(tracts, ["geoid"]), ["geoid"], places, "placesubtype")

    def mean_km(residents: str):
        weight = F.col(residents).cast("double")
        return F.try_divide(F.sum(F.col("km") * weight), F.sum(weight))

    return tracts.drop("geometry").join(distances, "geoid").groupBy("community", "placesubtype").agg(
        mean_km("total_population").alias("mean_km"), mean_km("black_population").alias("black_mean_km"))
