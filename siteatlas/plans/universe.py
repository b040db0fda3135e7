"""Stack the cleaned registries into one site table and place sites in areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteatlas.operators.spatial import point_in_polygon_join
from siteatlas.operators.tables import union_widening

UNIVERSE_COLUMNS = (
    "universe_id",
    "name",
    "street_address",
    "city",
    "state",
    "zip",
    "source",
    "biz_activity_classification",
    "biz_activity_code",
    "biz_activity_label",
    "black_owned",
    "match_label",
    "doing_business_as_name",
    "owner_first",
    "owner_last",
    "phone",
    "email",
    "geometry",
    "lon",
    "lat",
)

# Ownership label by source. The label reflects the source, not a check of
# each row: every field-survey place is "confirmed" although that registry is
# not filtered on ownership. Other sources are "unverified".
OWNERSHIP_LABELS = {"licenses": "likely", "mwdbe": "confirmed", "mapcorps": "confirmed", "infogroup": "unverified"}
DEFAULT_OWNERSHIP = "unverified"
# How each source classifies business activity; other sources are "Other".
ACTIVITY_CLASSIFICATIONS = {
    "licenses": "License Code",
    "infogroup": "NAICS",
    "mwdbe": "NAICS",
    "mapcorps": "PlaceSubType",
}
DEFAULT_CLASSIFICATION = "Other"


def _case_map(col: str, mapping: dict[str, str], default: str):
    expr = None
    for k, v in mapping.items():
        expr = F.when(F.col(col) == k, F.lit(v)) if expr is None else expr.when(F.col(col) == k, F.lit(v))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


# Columns a source may lack before labeling, with their types.
_SOURCE_COLUMNS = {
    "universe_id": "string", "name": "string", "street_address": "string", "city": "string",
    "state": "string", "zip": "int", "source": "string", "naics6": "string", "naics6_title": "string",
    "license_code": "string", "license_description": "string", "placesubtype": "string",
    "match_label": "string", "doing_business_as_name": "string", "owner_first": "string",
    "owner_last": "string", "phone": "string", "phonenumber": "string", "email": "string",
}


def label_universe(
    stacked: DataFrame,
    ownership: dict[str, str] | None = None,
    classifications: dict[str, str] | None = None,
) -> DataFrame:
    """Universe columns for stacked site rows of any mix of sources.

    The activity code is the 6-digit industry code or the license code, the
    label its title, the license description or the place subtype; the phone
    is the registry's phone or the survey's phone number; ``lon`` and ``lat``
    are the point's. Columns a source lacks are NULL.
    """
    for c, t in _SOURCE_COLUMNS.items():
        if c not in stacked.columns:
            stacked = stacked.withColumn(c, F.lit(None).cast(t))
    labeled = stacked.select(
        "*",
        _case_map("source", ownership or OWNERSHIP_LABELS, DEFAULT_OWNERSHIP).alias("black_owned"),
        _case_map("source", classifications or ACTIVITY_CLASSIFICATIONS, DEFAULT_CLASSIFICATION).alias(
            "biz_activity_classification"
        ),
        F.coalesce(F.col("naics6"), F.col("license_code")).alias("biz_activity_code"),
        F.coalesce(F.col("naics6_title"), F.col("license_description"), F.col("placesubtype")).alias(
            "biz_activity_label"
        ),
        F.coalesce(F.col("phone"), F.col("phonenumber")).alias("_phone"),
    )
    out = labeled.drop("phone").withColumnRenamed("_phone", "phone")
    out = out.withColumn("lon", F.col("geometry.x")).withColumn("lat", F.col("geometry.y"))
    return out.select(*UNIVERSE_COLUMNS)


def business_universe(
    certified: DataFrame,
    licenses: DataFrame,
    establishments: DataFrame,
    field_survey: DataFrame,
    ownership: dict[str, str] | None = None,
    classifications: dict[str, str] | None = None,
) -> DataFrame:
    """One site table from the four cleaned registries.

    Sources are stacked, not matched: a business in three registries is three
    rows, so the union needs no shuffle. See ``label_universe`` for the
    derived columns.
    """
    stacked = union_widening(
        [
            certified.drop("naics4", "naics4_title", "mwdbe_id"),
            licenses,
            establishments.drop("naics4", "naics4_title"),
            field_survey,
        ]
    )
    return label_universe(stacked, ownership, classifications)


def tag_areas(sites: DataFrame, areas: DataFrame, x: str = "lon", y: str = "lat", **kwargs) -> DataFrame:
    """Every site with each community area containing its point.

    A site in no area keeps one row with a NULL ``community``; a site on a
    border shared by k areas gives k rows. Site columns are unchanged.
    """
    return point_in_polygon_join(
        sites, x, y, areas.select("community", "geometry"), ["community"], **kwargs
    )


def border_sites(tagged: DataFrame, columns: tuple[str, ...] = UNIVERSE_COLUMNS) -> DataFrame:
    """Sites that lie in two or more areas, with the sorted area names.

    Rows are grouped by all site columns. A group of m identical site rows
    each tagged with k areas holds m * k rows, so m is recovered exactly and
    each repeated site still gives its own output row, without any row id.
    Counting and the area set are partial aggregates (the set is bounded by
    the number of areas).
    """
    g = tagged.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("_rows"), F.array_sort(F.collect_set("community")).alias("communities")
    )
    g = g.withColumn("n_areas", F.size("communities").cast("long")).filter(F.col("n_areas") >= 2)
    g = g.withColumn("_copies", (F.col("_rows") / F.col("n_areas")).cast("int"))
    return g.select(
        "universe_id", "source", "lon", "lat", "n_areas", "communities",
        F.explode(F.array_repeat(F.lit(1), F.col("_copies"))).alias("_copy"),
    ).drop("_copy")
