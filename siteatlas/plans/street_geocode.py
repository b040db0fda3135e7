"""Place addresses along street centerlines, also where the street's name is misspelled.

An address such as ``3279 N XANQUIN ST STE 4`` is taken apart into house number,
direction, street name and type. The street is the one of the same direction
and type whose name differs by at most one letter; the segment is one whose
numbers on the odd or even side include the house; the point lies as far along
the line as the house number lies between the segment's first and last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.operators.fuzzy import edits, searched_halves, stored_halves
from siteatlas.operators.geocode import normalize_part
from siteatlas.operators.joins import DEFAULT_HOT_KEY_ROWS, skew_split_join

# House number, direction, street name and type of a normalized address; what follows a unit word is ignored.
ADDRESS = r"^(\d{1,6}) ([NSEW]) (.+?) ([A-Z]+)(?: (?:STE|SUITE|APT|UNIT|FL|FLOOR|RM|ROOM)\b.*)?$"
STREET = ("dir", "name", "type")
# Segments are found by house numbers in steps of this size: about one block.
NUMBERS_PER_STEP = 100


def parsed_address(street: Column) -> list[Column]:
    """House number (``number``) and street (``dir``, ``name``, ``type``) of a normalized address; NULL where it has another form."""
    parts = [F.nullif(F.regexp_extract(street, ADDRESS, i), F.lit("")) for i in range(1, 5)]
    return [parts[0].cast("int").alias("number"), *[p.alias(n) for p, n in zip(parts[1:], STREET)]]


def point_along(line: Column, share: Column) -> Column:
    """The point at ``share`` (0 to 1) of a line's length, on its own coordinates."""
    def length(i: Column) -> Column:
        return F.sqrt(F.pow(line[i + 1]["x"] - line[i]["x"], 2) + F.pow(line[i + 1]["y"] - line[i]["y"], 2))

    pieces = F.when(F.size(line) > 1, F.transform(F.sequence(F.lit(0), F.size(line) - 2), length)).otherwise(F.array(F.lit(0.0)))
    wanted = share * F.aggregate(pieces, F.lit(0.0), lambda a, b: a + b)
    start = F.struct(F.lit(0.0).alias("done"), line[0]["x"].alias("x"), line[0]["y"].alias("y"))

    def step(at: Column, i: Column) -> Column:
        part = F.coalesce(F.try_divide(F.least(wanted - at["done"], pieces[i]), pieces[i]), F.lit(0.0))
        return F.when((wanted > at["done"]) & (i < F.size(line) - 1), F.struct(
            (at["done"] + pieces[i]).alias("done"),
            (line[i]["x"] + part * (line[i + 1]["x"] - line[i]["x"])).alias("x"),
            (line[i]["y"] + part * (line[i + 1]["y"] - line[i]["y"])).alias("y"))).otherwise(at)

    return F.aggregate(F.sequence(F.lit(0), F.size(pieces) - 1), start, step)


def segment_sides(segments: DataFrame) -> DataFrame:
    """One row for each side of a segment with houses: its street, first and last number, and line."""
    side = F.inline(F.array(*[F.struct(F.col(f"{s}_from").alias("from"), F.col(f"{s}_to").alias("to")) for s in ("left", "right")]))
    rows = segments.select(
        "segment_id", "pre_dir", normalize_part(F.col("street_name")).alias("street_name"), "street_type", "geometry", side)
    return rows.filter(F.col("from").isNotNull() & F.col("to").isNotNull() & (F.size("geometry") > 0))


def matching_streets(searched: DataFrame, streets: DataFrame, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Every searched street (``dir``, ``name``, ``type``) with the drawn ones whose name differs by at most one letter."""
    left = searched.select(*STREET, F.explode(searched_halves(F.col("name"))).alias("half"))
    right = streets.select("pre_dir", "street_name", "street_type", F.explode(stored_halves(F.col("street_name"))).alias("their_half"))
    pairs = skew_split_join(left, right, ["dir", "type", "half"], ["pre_dir", "street_type", "their_half"], hot_key_rows=hot_key_rows)
    pairs = pairs.withColumn("edits", edits(F.col("name"), F.col("street_name"))).filter(F.col("edits").isNotNull())
    return pairs.select(*STREET, "street_name", "edits").distinct()


def geocode_along_streets(
    addresses: DataFrame, segments: DataFrame, city: str = "CHICAGO", hot_key_rows: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Every address with its point on a street segment, or NULLs where none fits.

    ``addresses`` are distinct normalized ones (``street``, ``city``, ``state``,
    ``postalcode``). Only those in ``city``, or without a city, are looked up,
    as the segments are that city's. The fewest misspelled letters win, then
    the lowest ``segment_id``. Adds ``lat``, ``long``, ``segment_id`` and
    ``edits``.
    """
    parts = ["street", "city", "state", "postalcode"]
    here = F.coalesce(F.col("city") == city, F.lit(True))
    houses = addresses.filter(here).select("street", *parsed_address(F.col("street"))).dropna().distinct()
    sides = segment_sides(segments)
    matched = matching_streets(houses.select(*STREET).distinct(), sides.select("pre_dir", "street_name", "street_type").distinct(), hot_key_rows)
    houses = houses.join(matched, list(STREET)).withColumn("step", F.floor(F.col("number") / NUMBERS_PER_STEP))
    low, high = F.least("from", "to"), F.greatest("from", "to")
    sides = sides.withColumn("their_step", F.explode(F.sequence(F.floor(low / NUMBERS_PER_STEP), F.floor(high / NUMBERS_PER_STEP))))
    sides = sides.withColumnRenamed("street_name", "their_name")
    found = skew_split_join(houses, sides, ["dir", "street_name", "type", "step"], ["pre_dir", "their_name", "street_type", "their_step"],
                            hot_key_rows=hot_key_rows)
    found = found.filter(F.col("number").between(low, high) & (F.col("number") % 2 == F.col("from") % 2))
    best = found.groupBy("street").agg(F.min_by(
        F.struct("segment_id", "edits", "number", "from", "to", "geometry"), F.struct("edits", "segment_id")).alias("best"))
    share = F.coalesce(F.try_divide(F.col("best.number") - F.col("best.from"), F.col("best.to") - F.col("best.from")), F.lit(0.5))
    best = best.withColumn("point", point_along(F.col("best.geometry"), share))
    # The city decides again here: the same street text can also stand for an address in another town.
    out = addresses.join(best.withColumnRenamed("street", "_street"), here & (F.col("street") == F.col("_street")), "left")
    return out.select(*parts, F.col("point.y").alias("lat"), F.col("point.x").alias("long"), "best.segment_id", "best.edits")
