"""Registry cleaning rules on small hand-made rows (all names and addresses are made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from siteatlas.functions.text import concat_na, normalize_name, pad_left, strip_blanks, whole_number
from siteatlas.operators.geocode import best_answers, geocode
from siteatlas.plans import registries as R

FIRM_COLS = (
    "row_id long, company_name string, owner_first string, owner_last string, physical_address string, "
    "city string, state string, zip string, phone string, email string, ethnicity string, capability string, "
    "commodity_codes string, certification_type string"
)


def firm(row_id, name="Acme", addr="1 MAIN ST", phone=None, eth="African American", cap=None, codes=None, zip_="60615"):
    return (row_id, name, "F", "L", addr, "CHICAGO", "IL", zip_, phone, None, eth, cap, codes, "MBE")


def test_code_fields(spark):
    firms = spark.createDataFrame(
        [
            firm(1, codes="NAICS 238210 Electrical; NAICS 541330"),
            firm(2, cap="541330 Design"),
            firm(3, codes="none", cap="541330 Design"),
            firm(4, codes="Full-service 722511"),
        ],
        FIRM_COLS,
    )
    got = {r.row_id: (r.naics6, r.naics4) for r in R.certified_codes(firms).collect()}
    assert got == {1: ("238210", "2382"), 2: ("541330", "5413"), 3: ("", ""), 4: ("-72251", "7225")}


def test_ethnicity_filter_is_exact(spark):
    firms = spark.createDataFrame(
        [firm(1, eth="African American"), firm(2, eth="african american"), firm(3, eth=None),
         firm(4, eth="African-American (Black)"), firm(5, eth=" African American")],
        FIRM_COLS,
    )
    assert sorted(r.row_id for r in R.black_owned_firms(firms).collect()) == [1, 4]


def test_text_helpers(spark):
    df = spark.createDataFrame([("02134", "1001020100", "12", "MAIN ST", None), ("60615-1234", "123456789012", None, "X", "2")],
                               "z string, g string, b string, s string, u string")
    rows = df.select(
        whole_number(F.col("z")).alias("zip"), pad_left(F.col("g"), 11).alias("g"),
        concat_na("b", F.lit(" "), "s", F.lit(", "), "u").alias("addr"),
    ).collect()
    assert [tuple(r) for r in rows] == [(2134, "01001020100", "12 MAIN ST, NA"), (None, "123456789012", "NA X, 2")]
    assert normalize_name("Seq. No.") == "seq__no_"
    assert normalize_name("Doing Business  As/Name") == "doing_business_as_name"


ANSWERS = "provider string, street string, city string, state string, postalcode string, lat double, long double"


def test_geocode_cascade_priority(spark):
    answers = spark.createDataFrame(
        [
            ("osm", "1 Main St.", "Chicago", "IL", "60615", 41.0, -87.0),
            ("census", "1 MAIN ST", "CHICAGO", "IL", "60615-0001", 42.0, -88.0),
            ("census", "1 MAIN ST", "CHICAGO", "IL", "60615", 41.5, -88.5),
            ("osm", "2 OAK AVE", "CHICAGO", "IL", "60615", 40.0, -86.0),
            ("census", "2 OAK AVE", "CHICAGO", "IL", "60615", None, None),
            ("census", "3 ELM", None, "IL", None, 43.0, -89.0),
        ],
        ANSWERS,
    )
    firms = spark.createDataFrame(
        [firm(1, addr="1  main st"), firm(2, addr="2 Oak Ave"), firm(3, addr="4 NOWHERE"), firm(4, addr=None)],
        FIRM_COLS,
    )
    got = {r.row_id: (r.lat, r.long, r.geo_method) for r in geocode(firms, "physical_address", "city", "state", "zip", best_answers(answers)).collect()}
    assert got == {1: (41.5, -88.5, "census"), 2: (40.0, -86.0, "osm"), 3: (None, None, None), 4: (None, None, None)}


def test_only_licenses_without_a_latitude_are_filled(spark):
    # Made-up licenses that all stand at one known address but for the last three.
    answers = spark.createDataFrame([("osm", "1 MAIN ST", "CHICAGO", "IL", None, 41.0, -87.0)], ANSWERS)
    licenses = spark.createDataFrame(
        [("both", "1 Main St", 1.0, 2.0), ("no longitude", "1 Main St", 1.0, None), ("neither", "1 Main St", None, None),
         ("neither", "1 Main St", None, None), ("no latitude", "1 Main St", None, 2.0), ("unknown", "9 Elm", None, 2.0),
         ("no street", None, None, None), ("no street but a point", None, 1.0, 2.0)],
        "id string, address string, latitude double, longitude double",
    ).selectExpr("*", "'CHICAGO' AS city", "'IL' AS state", "CAST(NULL AS STRING) AS zip_code")
    got = R.backfill_detail(licenses, best_answers(answers))
    assert got.columns == [*licenses.columns, "_outcome"]
    assert sorted(map(tuple, got.select("id", "latitude", "longitude", "_outcome").collect()), key=str) == [
        ("both", 1.0, 2.0, "had_point"), ("neither", 41.0, -87.0, "geocoded_osm"), ("neither", 41.0, -87.0, "geocoded_osm"),
        ("no latitude", 41.0, 2.0, "geocoded_osm"), ("no longitude", 1.0, None, "longitude_only_missing"),
        ("no street but a point", 1.0, 2.0, "had_point"), ("no street", None, None, "unresolved"), ("unknown", None, 2.0, "unresolved")]


def test_field_survey_numbering_keeps_gaps(spark):
    cols = ("row_id long, name string, buildingnumber string, street string, unit string, city string, zip int, "
            "placestatus string, placetype string, placesubtype string, privateresidence string, mappedyear int, "
            "phonenumber string, lat double, lng double")
    survey = spark.createDataFrame(
        [
            (1, "a", "1", "X ST", None, "C", 1, "Open", None, None, None, 2019, None, 41.0, -87.0),
            (2, "b", "1", "X ST", None, "C", 1, "Open", None, None, None, 2019, None, None, -87.0),
            (3, "c", "1", "X ST", None, "C", 1, "Open", None, None, None, 2019, None, 41.0, -87.0),
            (4, "d", "1", "X ST", None, "C", 1, "Out of Business", None, None, None, 2019, None, 41.0, -87.0),
            (5, "e", "1", "X ST", None, "C", 1, "out of business", None, None, None, 2019, None, 41.0, -87.0),
            (6, "f", "1", "X ST", None, "C", 1, None, None, None, None, 2019, None, 41.0, -87.0),
        ],
        cols,
    )
    got = sorted((r.universe_id, r.name, r.street_address) for r in R.field_survey_sites(survey).collect())
    assert got == [("mapcorps_1", "a", "1 X ST, NA"), ("mapcorps_3", "c", "1 X ST, NA"), ("mapcorps_4", "e", "1 X ST, NA")]


def test_certified_dedupe_and_null_phone_numbered_last(spark):
    answers = spark.createDataFrame([("census", "1 MAIN ST", "CHICAGO", "IL", "60615", 41.0, -87.0)], ANSWERS)
    firms = spark.createDataFrame(
        [firm(7, phone="555"), firm(3, phone="999"), firm(5, name="Beta", phone=None), firm(9, name="Gamma", phone="111")],
        FIRM_COLS,
    )
    lookup = spark.createDataFrame([("x", "y")], "naics_code string, naics_title string")
    got = sorted((r.mwdbe_id, r.name, r.phone) for r in R.certified_sites(firms, lookup, best_answers(answers)).collect())
    assert got == [(1, "Gamma", "111"), (2, "Acme", "999"), (3, "Beta", None)]


def test_only_plain_numbers_are_whole_numbers(spark):
    texts = ["02134", " 60615", "60615D", "60615f", "0x10p0", "1.5", "IL", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(whole_number(df.t)).collect()] == [2134, 60615, None, None, None, None, None, None]


def test_all_kinds_of_blanks_are_trimmed_at_the_edges_only(spark):
    values = [" \t\r\n\x0b\fMain \n St\f \n", "plain", " \n ", "", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").orderBy("i")
    assert [r[0] for r in rows.select(strip_blanks(F.col("v"))).collect()] == ["Main \n St", "plain", "", "", None]
