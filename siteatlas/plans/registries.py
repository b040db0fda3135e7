"""Clean the four business registries into located site tables.

Each registry has its own columns, keys and defects; each function here takes
the raw registry (plus lookups) and returns sites in the registry's own shape,
ready to be stacked by ``siteatlas.plans.universe``:

* certified minority/women-owned firm directory -> ``certified_sites`` (mwdbe)
* field survey of places mapped on foot -> ``field_survey_sites`` (mapcorps)
* purchased establishment list -> ``establishment_sites`` (infogroup)
* city business licenses -> ``license_sites`` (licenses)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.geometry import make_point
from siteatlas.functions.text import (
    code_prefix,
    concat_na,
    is_one_of,
    keep_code_chars,
    strip_blanks,
    whole_number,
)
from siteatlas.operators.geocode import geocode
from siteatlas.operators.joins import DEFAULT_HOT_KEY_ROWS, broadcast_if_bounded, skew_split_join
from siteatlas.operators.tables import dedupe_keep_first, sequential_id

# Ethnicity values of the certified-firm directory that mark a Black-owned
# firm, compared exactly (case and blanks matter).
BLACK_OWNED_ETHNICITIES = ("African-American (Black)", "African American")
# Place status of the field survey that marks a closed place.
CLOSED_STATUS = "Out of Business"
# City value of in-city business licenses, compared exactly.
LICENSE_CITY = "CHICAGO"
# The industry code hierarchy has a few thousand codes at most.
LOOKUP_MAX_ROWS = 100_000


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


# ---------------------------------------------------------------- industry codes


def industry_lookup(codes: DataFrame) -> DataFrame:
    """Code and title of every complete row of the industry code hierarchy.

    Both are trimmed of surrounding whitespace; rows with a NULL code or title
    (footnotes, untitled codes) are dropped. Codes are text: 2 to 6 digits or
    a range such as ``31-33``.
    """
    out = codes.select(
        strip_blanks(F.col("naics_us_code")).alias("naics_code"),
        strip_blanks(F.col("naics_us_title")).alias("naics_title"),
    )
    return out.filter(F.col("naics_code").isNotNull() & F.col("naics_title").isNotNull())


def bounded_lookup(lookup: DataFrame) -> DataFrame:
    """The code lookup, hinted for broadcast once its size is proven small."""
    out, _ = broadcast_if_bounded(lookup, LOOKUP_MAX_ROWS)
    return out


def add_titles(df: DataFrame, lookup: DataFrame, code_col: str, title_col: str) -> DataFrame:
    """Left-join the title of ``code_col`` by exact equality; NULL when absent.

    Pass a lookup from ``bounded_lookup`` to have it broadcast.
    """
    side = lookup.select(F.col("naics_code").alias("_code"), F.col("naics_title").alias(title_col))
    out = df.join(side, df[code_col] == side["_code"], "left")
    return out.drop("_code")


# ---------------------------------------------------------------- certified firms


def certified_codes(firms: DataFrame) -> DataFrame:
    """Add ``naics6`` and ``naics4`` from the free-text code columns.

    Everything but digits and ``-`` is deleted from ``commodity_codes`` and
    ``capability``; ``naics6`` is the first six characters of the cleaned
    commodity codes, or of the cleaned capability when commodity codes are
    NULL. An empty result is ``''``, not NULL, and blocks the fallback.
    ``naics4`` is the first four characters of ``naics6`` without hyphens, so
    ``'Full-service 722511'`` gives ``'-72251'`` and ``'7225'``.
    """
    cc = keep_code_chars(F.col("commodity_codes"))
    cap = keep_code_chars(F.col("capability"))
    naics6 = F.coalesce(code_prefix(cc, 6), code_prefix(cap, 6))
    return firms.withColumn("naics6", naics6).withColumn(
        "naics4", code_prefix(F.regexp_replace(F.col("naics6"), "-", ""), 4)
    )


def black_owned_firms(firms: DataFrame) -> DataFrame:
    """Firms whose ethnicity is one of the Black-owned values (NULL is out)."""
    return firms.filter(is_one_of(F.col("ethnicity"), list(BLACK_OWNED_ETHNICITIES)))


def geocode_firms(firms: DataFrame, winners: DataFrame, winners_bound: DataFrame | None = None) -> DataFrame:
    """Add ``lat``, ``long`` and ``geo_method`` to firms by their physical address."""
    return geocode(firms, "physical_address", "city", "state", "zip", winners, winners_bound=winners_bound)


def certified_sites(
    firms: DataFrame, lookup: DataFrame, winners: DataFrame, winners_bound: DataFrame | None = None
) -> DataFrame:
    """Located, de-duplicated, numbered Black-owned firms with industry titles.

    Steps: ethnicity filter, code fields, geocoding, drop unlocated, titles,
    keep the lowest ``row_id`` per (name, street_address), number 1..N by
    phone, email, name, street_address (NULL last, ties by row_id).
    """
    f = certified_codes(black_owned_firms(firms))
    f = geocode_firms(f, winners, winners_bound).filter(F.col("lat").isNotNull() & F.col("long").isNotNull())
    sites = f.select(
        "row_id",
        F.col("company_name").alias("name"),
        "owner_first",
        "owner_last",
        F.col("physical_address").alias("street_address"),
        "city",
        "state",
        whole_number(F.col("zip")).alias("zip"),
        "phone",
        "email",
        "naics6",
        "naics4",
        F.lit("mwdbe").alias("source"),
        make_point("long", "lat").alias("geometry"),
    )
    lookup = bounded_lookup(lookup)
    sites = add_titles(sites, lookup, "naics4", "naics4_title")
    sites = add_titles(sites, lookup, "naics6", "naics6_title")
    sites = dedupe_keep_first(sites, ["name", "street_address"], ["row_id"])
    numbered = sequential_id(
        sites, [asc("phone"), asc("email"), asc("name"), asc("street_address"), asc("row_id")], "mwdbe_id"
    )
    return numbered.select(
        "mwdbe_id",
        F.concat(F.lit("mwdbe_"), F.col("mwdbe_id").cast("string")).alias("universe_id"),
        "name",
        "owner_first",
        "owner_last",
        "street_address",
        "city",
        "state",
        "zip",
        "phone",
        "email",
        "naics6",
        "naics4",
        "naics4_title",
        "naics6_title",
        "source",
        "geometry",
    )


# ---------------------------------------------------------------- field survey


def open_places(survey: DataFrame) -> DataFrame:
    """Places whose status is present and not exactly the closed status."""
    return survey.filter(F.col("placestatus").isNotNull() & (F.col("placestatus") != CLOSED_STATUS))


def field_survey_sites(survey: DataFrame) -> DataFrame:
    """Numbered, located field-survey places.

    Closed places (and places without a status) leave; the address is
    ``building street, unit`` with missing parts written ``NA``; all kept rows
    are numbered 1..N by name, street_address, phonenumber, lat, lng (NULL
    last, ties by row_id) and only then are unlocated rows dropped, so
    numbers have gaps.
    """
    s = open_places(survey).withColumn(
        "street_address", concat_na("buildingnumber", F.lit(" "), "street", F.lit(", "), "unit")
    )
    numbered = sequential_id(
        s,
        [asc("name"), asc("street_address"), asc("phonenumber"), asc("lat"), asc("lng"), asc("row_id")],
        "mapcorps_id",
    )
    located = numbered.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return located.select(
        "mapcorps_id",
        F.concat(F.lit("mapcorps_"), F.col("mapcorps_id").cast("string")).alias("universe_id"),
        "name",
        "street_address",
        "city",
        "zip",
        "placestatus",
        "placetype",
        "placesubtype",
        "privateresidence",
        "mappedyear",
        "phonenumber",
        F.lit("mapcorps").alias("source"),
        make_point("lng", "lat").alias("geometry"),
    )


# ---------------------------------------------------------------- establishments


def establishment_sites(establishments: DataFrame, lookup: DataFrame) -> DataFrame:
    """Located establishments with 4- and 6-digit industry titles.

    Codes are the first 4 and 6 characters of ``primary_naics_code`` as text.
    Repeated ``abi`` values stay separate rows.
    """
    e = establishments.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    e = e.withColumn("naics4", code_prefix(F.col("primary_naics_code"), 4)).withColumn(
        "naics6", code_prefix(F.col("primary_naics_code"), 6)
    )
    lookup = bounded_lookup(lookup)
    e = add_titles(e, lookup, "naics4", "naics4_title")
    e = add_titles(e, lookup, "naics6", "naics6_title")
    return e.select(
        F.concat(F.lit("infogroup_"), F.col("abi")).alias("universe_id"),
        "abi",
        F.col("company").alias("name"),
        F.col("address_line_1").alias("street_address"),
        "city",
        "state",
        F.col("zipcode").cast("int").alias("zip"),
        "naics4",
        "naics6",
        "naics4_title",
        "naics6_title",
        "employee_size_5_location",
        "sales_volume_9_location",
        "year_established",
        "subsidiary_number",
        "parent_number",
        F.lit("infogroup").alias("source"),
        make_point("longitude", "latitude").alias("geometry"),
    )


# ---------------------------------------------------------------- licenses


def in_city_licenses(licenses: DataFrame, city: str = LICENSE_CITY) -> DataFrame:
    return licenses.filter(F.col("city") == city)


def backfill_detail(
    licenses: DataFrame, winners: DataFrame, city: str = LICENSE_CITY, winners_bound: DataFrame | None = None
) -> DataFrame:
    """In-city licenses with coordinates filled in, plus how each row got them.

    Only rows with a NULL latitude are geocoded (by address, city, state and
    zip code); each coordinate keeps its own value when present. Rows with a
    latitude but no longitude are not geocoded. Adds ``_outcome``:
    ``had_point``, ``longitude_only_missing``, ``geocoded_<provider>`` or
    ``unresolved``. Rows are not dropped here.
    """
    latitude, longitude, provider = F.col("latitude"), F.col("longitude"), F.col("_gmethod")
    geo = geocode(
        in_city_licenses(licenses, city), "address", "city", "state", "zip_code", winners, "_glat", "_glong", "_gmethod",
        when=latitude.isNull(), winners_bound=winners_bound,
    )
    outcome = (
        F.when(latitude.isNotNull() & longitude.isNotNull(), F.lit("had_point"))
        .when(latitude.isNotNull(), F.lit("longitude_only_missing"))
        .when(provider.isNotNull(), F.concat(F.lit("geocoded_"), provider))
        .otherwise(F.lit("unresolved"))
    )
    filled = {"latitude": F.coalesce(latitude, F.col("_glat")), "longitude": F.coalesce(longitude, F.col("_glong"))}
    return geo.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in licenses.columns], outcome.alias("_outcome"))


def located(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    return df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())


def license_backfill(
    licenses: DataFrame, winners: DataFrame, city: str = LICENSE_CITY, winners_bound: DataFrame | None = None
) -> DataFrame:
    """In-city licenses with both coordinates, after filling from stored answers."""
    return located(backfill_detail(licenses, winners, city, winners_bound)).drop("_outcome")


def match_accounts(
    licenses: DataFrame,
    matches: DataFrame,
    max_broadcast_rows: int = 2_000_000,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Inner join of license rows with the owner-match list on ``account_number``.

    An account listed k times gives each of its rows k rows. The match list is
    broadcast when it is proven small, so the licenses are never shuffled.
    Otherwise both sides shuffle on the account, and accounts holding more
    than ``hot_key_rows`` license rows (one large chain) are salted across
    many tasks, each meeting a copy of only that account's match rows.
    """
    m = matches.select(F.col("account_number").alias("_acct"), "match_label", "match_score")
    mb, small = broadcast_if_bounded(m, max_broadcast_rows)
    if small:
        out = licenses.join(mb, licenses["account_number"].eqNullSafe(mb["_acct"]), "inner")
    else:
        out = skew_split_join(licenses, m, "account_number", "_acct", "inner", hot_key_rows=hot_key_rows)
    return out.drop("_acct")


def license_sites(backfilled: DataFrame, matches: DataFrame) -> DataFrame:
    """Matched, located in-city licenses as sites (one row per license row and match)."""
    j = match_accounts(backfilled, matches)
    return j.select(
        F.concat(F.lit("licenses_"), F.col("license_id")).alias("universe_id"),
        "id",
        "license_id",
        "account_number",
        "site_number",
        F.coalesce(F.col("legal_name"), F.col("doing_business_as_name")).alias("name"),
        "legal_name",
        "doing_business_as_name",
        F.col("address").alias("street_address"),
        "city",
        "state",
        whole_number(F.col("zip_code")).alias("zip"),
        F.lit("licenses").alias("source"),
        "license_code",
        "license_description",
        "business_activity_id",
        "business_activity",
        "match_label",
        make_point("longitude", "latitude").alias("geometry"),
    )
