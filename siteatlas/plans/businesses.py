"""Businesses behind the site rows: who is the same, since when, until when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteatlas.operators.geocode import normalize_part
from siteatlas.operators.joins import DEFAULT_HOT_KEY_ROWS, skew_split_join
from siteatlas.operators.linkage import agreeing_groups
from siteatlas.operators.periods import merged_periods
from siteatlas.session import stored_once

# Ownership labels from the strongest to the weakest.
LABELS_BY_STRENGTH = ("confirmed", "likely", "unverified")
LICENSED_SITE = ("account_number", "site_number")
# What tells which rows of the universe are one business, and how it is labelled.
MEMBER_COLUMNS = ("universe_id", "source", "black_owned", "name", "street_address", "phone")


def same_business_fields(name: Column, street_address: Column, phone: Column) -> list[Column]:
    """Name, street and phone as they are compared: letters upper-cased, signs and unit left out, phones by their digits."""
    return [
        normalize_part(name).alias("same_name"),
        normalize_part(F.substring_index(street_address, ",", 1)).alias("same_street"),
        F.regexp_replace(phone, "[^0-9]", "").alias("same_phone"),
    ]


def business_members(universe: DataFrame, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """The business of every ``universe_id``, with the id's rows (``n``), sources (``from``) and label (``strength``).

    Rows are one business when they share ``universe_id`` or agree in two of
    name, street address and phone, also through other rows. ``business_id``
    is the lowest ``universe_id``. ``universe`` is read twice, so pass a stored table.
    """
    strength = F.array_position(F.array(*map(F.lit, LABELS_BY_STRENGTH)), F.col("black_owned"))
    per_id = universe.groupBy("universe_id").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("source").alias("from"), F.min(strength).alias("strength"))
    rows = universe.select("universe_id", *same_business_fields(F.col("name"), F.col("street_address"), F.col("phone")))
    groups = agreeing_groups(rows, "universe_id", ["same_name", "same_street", "same_phone"], hot_key_rows=hot_key_rows)
    joined = per_id.join(groups, "universe_id", "left")
    return joined.select("universe_id", F.coalesce("group", "universe_id").alias("business_id"), "n", "from", "strength")


def strongest_label() -> Column:
    """The strongest ownership label among the members of a group."""
    return F.element_at(F.array(*map(F.lit, LABELS_BY_STRENGTH)), F.min("strength").cast("int")).alias("black_owned")


def distinct_businesses(universe: DataFrame, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """One row per business with its rows, sources and strongest ownership label; see ``business_members``."""
    rows = stored_once(universe.select(*MEMBER_COLUMNS), "businesses")
    return business_members(rows, hot_key_rows).groupBy("business_id").agg(
        F.sum("n").alias("n_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("from")))).alias("sources"),
        strongest_label(),
    )


def sites_with_staff(universe: DataFrame, establishments: DataFrame) -> DataFrame:
    """The universe's places with ``employees`` and ``sales``, which only establishments have.

    ``establishments`` are the sites that the universe holds as source
    ``infogroup``; they take those rows' place, so repeated ids keep their own values.
    """
    sales = F.col("sales_volume_9_location")
    finite = F.when(~F.isnan(sales) & (F.abs(sales) != float("inf")), sales)
    staffed = establishments.select(
        "universe_id", F.col("geometry.x").alias("lon"), F.col("geometry.y").alias("lat"),
        F.col("employee_size_5_location").alias("employees"), finite.alias("sales"))
    others = universe.filter("source != 'infogroup'").select("universe_id", "lon", "lat")
    return staffed.unionByName(others, allowMissingColumns=True)


def employment_by_ownership(tagged: DataFrame, members: DataFrame, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Businesses, employees and sales for every area and ownership label.

    ``tagged`` are the rows of ``sites_with_staff`` with their ``community``. A
    site counts under the strongest label of its business (``business_members``),
    and a business in each area where it has a site.
    """
    members = stored_once(members.select("universe_id", "business_id", "strength"), "business_members")
    labels = members.groupBy(F.col("business_id").alias("labelled")).agg(strongest_label())
    labelled = skew_split_join(
        members.select("universe_id", "business_id"), labels, ["business_id"], ["labelled"], hot_key_rows=hot_key_rows)
    # One row for each id and area, so that ids with many rows are no hot keys.
    per_id = tagged.filter(F.col("community").isNotNull()).groupBy("universe_id", "community").agg(
        F.sum("employees").alias("employees"), F.sum("sales").alias("sales"))
    per_business = per_id.join(labelled, "universe_id").groupBy("community", "black_owned", "business_id").agg(
        F.sum("employees").alias("employees"), F.sum("sales").alias("sales"))
    return per_business.groupBy("community", "black_owned").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.coalesce(F.sum("employees"), F.lit(0)).alias("n_employees"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"))


def operating_periods(
    licenses: DataFrame, keys: tuple[str, ...] = LICENSED_SITE, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """When each licensed site was in business: ``opened``, ``closed`` and its distinct licenses.

    Licenses up to 24 hours apart continue a period. Rows without a start or an
    expiration, or expiring before they start, are left out.
    """
    rows = licenses.filter(F.col("license_start_date") <= F.col("expiration_date"))
    periods = merged_periods(rows, list(keys), "license_start_date", "expiration_date")
    held = rows.select(*keys, "license_start_date", "license_id").distinct()
    names = {k: f"_of_{k}" for k in [*keys, "license_start_date"]}
    in_period = skew_split_join(held, periods.withColumnsRenamed(names), list(names), list(names.values()), hot_key_rows=hot_key_rows)
    once = in_period.groupBy(*keys, "opened", "closed", "license_id").agg(F.lit(1))
    return once.groupBy(*keys, "opened", "closed").agg(F.count(F.lit(1)).alias("n_licenses"))


def turnover_by_area(tagged_licenses: DataFrame, areas: DataFrame, majority: DataFrame) -> DataFrame:
    """Licensed businesses that opened, closed and were open at the year's end, for every area and year.

    ``tagged_licenses`` are licenses with the ``community`` they lie in. A
    business that moves closes in one area and opens in the other. Years run
    from the first to the last in which a license starts.
    """
    licenses = tagged_licenses.filter(F.col("community").isNotNull() & (F.col("license_start_date") <= F.col("expiration_date")))
    licenses = stored_once(licenses.select("community", *LICENSED_SITE, "license_start_date", "expiration_date"), "area_licenses")
    periods = merged_periods(licenses, ["community", *LICENSED_SITE], "license_start_date", "expiration_date")
    periods = periods.select("community", *LICENSED_SITE, "opened", "closed").distinct()
    changes = periods.select("community", F.inline(F.array(
        F.struct(F.year("opened").alias("year"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.year("closed").alias("year"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))))
    changes = changes.groupBy("community", "year").agg(F.sum("opened").alias("n_opened"), F.sum("closed").alias("n_closed"))
    years = licenses.agg(F.min(F.year("license_start_date")).alias("first"), F.max(F.year("license_start_date")).alias("last"))
    majority = majority.select(F.col("community"), F.lit(True).alias("majority_black"))
    # One row of two years meets the areas, so this product is the areas themselves.
    grid = areas.select("community").crossJoin(F.broadcast(years)).select("community", F.explode(F.sequence("first", "last")).alias("year"))
    out = grid.join(majority, "community", "left").join(changes, ["community", "year"], "left")
    so_far = Window.partitionBy("community").orderBy("year")
    opened, closed = (F.coalesce(F.col(c), F.lit(0)) for c in ("n_opened", "n_closed"))
    return out.select(
        "community", "year", F.coalesce("majority_black", F.lit(False)).alias("majority_black"),
        opened.alias("n_opened"), closed.alias("n_closed"), F.sum(opened - closed).over(so_far).alias("n_open"))
