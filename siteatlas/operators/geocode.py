"""Geocoding as a table join against stored provider answers.

Providers' answers arrive as address-to-point tables (one row per answer, a
provider column saying who answered). An address is looked up by a normalized
key: upper case, punctuation deleted, blanks collapsed and trimmed, postal
code cut to five characters. The cascade is expressed as a priority: for each
normalized address the winning answer is the first provider in order, then the
smallest latitude, then the smallest longitude. Answers without a point are
misses and never win.

Picking winners is a grouped ``min`` over a struct, which Spark aggregates
partially before the shuffle, and the lookup is one left join that keeps the
row count of the addresses being geocoded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.operators.joins import DEFAULT_BROADCAST_ROWS, DEFAULT_HOT_KEY_ROWS, broadcast_if_bounded, skew_split_join

# Provider order of the cascade: the first provider that knows an address wins.
DEFAULT_PROVIDERS = ("census", "osm")
ADDRESS_PARTS = ("street", "city", "state", "postalcode")
POSTAL_LENGTH = 5


def normalize_part(c: Column) -> Column:
    """Upper case, ASCII punctuation deleted, blank runs collapsed, trimmed."""
    up = F.upper(c)
    no_punct = F.regexp_replace(up, r"\p{Punct}", "")
    return F.regexp_replace(F.regexp_replace(no_punct, r"\s+", " "), r"^ | $", "")


def address_key(street: Column, city: Column, state: Column, postalcode: Column, prefix: str = "_g") -> list[Column]:
    """The four normalized lookup columns named ``{prefix}street`` and so on."""
    return [
        normalize_part(street).alias(f"{prefix}street"),
        normalize_part(city).alias(f"{prefix}city"),
        normalize_part(state).alias(f"{prefix}state"),
        F.substring(normalize_part(postalcode.cast("string")), 1, POSTAL_LENGTH).alias(f"{prefix}postalcode"),
    ]


def best_answers(answers: DataFrame, providers: tuple[str, ...] = DEFAULT_PROVIDERS) -> DataFrame:
    """One winning answer per normalized address.

    Columns: ``street, city, state, postalcode`` (normalized), ``lat``,
    ``long``, ``geo_method`` (the provider). Answers with a NULL or NaN
    coordinate or a NULL street are ignored. Providers not listed rank after
    the listed ones, by name.
    """
    ok = answers.filter(
        F.col("street").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("long").isNotNull()
        & ~F.isnan("lat")
        & ~F.isnan("long")
    )
    rank = F.array_position(F.array(*[F.lit(p) for p in providers]), F.col("provider"))
    rank = F.when(rank > 0, rank).otherwise(F.lit(len(providers) + 1))
    # Struct fields compare in order: provider rank, then lat, then long; the
    # provider name only breaks ties between unlisted providers.
    keyed = ok.select(
        *address_key(F.col("street"), F.col("city"), F.col("state"), F.col("postalcode"), prefix=""),
        F.struct(rank.alias("rank"), F.col("lat"), F.col("long"), F.col("provider")).alias("_answer"),
    )
    best = keyed.groupBy(*ADDRESS_PARTS).agg(F.min("_answer").alias("_best"))
    return best.select(
        *ADDRESS_PARTS,
        F.col("_best.lat").alias("lat"),
        F.col("_best.long").alias("long"),
        F.col("_best.provider").alias("geo_method"),
    )


def geocode(
    df: DataFrame,
    street: str,
    city: str,
    state: str,
    postalcode: str,
    winners: DataFrame,
    lat: str = "lat",
    long: str = "long",
    method: str = "geo_method",
    when: Column | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_address_rows: int = DEFAULT_HOT_KEY_ROWS,
    winners_bound: DataFrame | None = None,
) -> DataFrame:
    """Add ``lat``, ``long`` and ``geo_method`` from the winning answer of each address.

    Every input row is kept once (the winners are unique per address). NULL
    address parts match NULL parts; a NULL street never matches. Rows no
    answer matches get NULLs, as do rows for which ``when`` is false.

    The winners are broadcast when counted to at most ``max_broadcast_rows``,
    so the rows are not shuffled; pass the raw answer table they were picked
    from as ``winners_bound`` to count that cheap scan instead of the
    winners' aggregate. Otherwise both sides shuffle on the
    address, and an address shared by more than ``hot_address_rows`` rows is
    salted over many tasks; the rows that ``when`` leaves out stay where they are.
    """
    cols = df.columns
    # Without a street nothing matches, so the rows that ``when`` leaves out need no normalizing.
    parts = [F.col(c) if when is None else F.when(when, F.col(c)) for c in (street, city, state, postalcode)]
    keyed = df.select("*", *address_key(*parts))
    # Winner columns get private names so that none clashes with the input's.
    w = winners.select(
        *[F.col(p).alias(f"_w{p}") for p in ADDRESS_PARTS],
        F.col("lat").alias("_wlat"), F.col("long").alias("_wlong"), F.col("geo_method").alias("_wmethod"),
    )
    lkeys = [f"_g{p}" for p in ADDRESS_PARTS]
    rkeys = [f"_w{p}" for p in ADDRESS_PARTS]
    asked = F.col("_gstreet").isNotNull()
    wb, small = broadcast_if_bounded(w, max_broadcast_rows, bound_by=winners_bound)
    if small:
        on = reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(lkeys, rkeys)])
        out = keyed.join(wb, on & asked, "left")
    elif when is None or df.isStreaming:
        out = skew_split_join(keyed, w, lkeys, rkeys, "left", hot_key_rows=hot_address_rows, condition=asked)
    else:
        out = skew_split_join(keyed.filter(asked), w, lkeys, rkeys, "left", hot_key_rows=hot_address_rows)
        out = out.unionByName(keyed.filter(~asked), allowMissingColumns=True)
    return out.select(
        *cols, F.col("_wlat").alias(lat), F.col("_wlong").alias(long), F.col("_wmethod").alias(method)
    )


def distinct_addresses(df: DataFrame, street: str, city: str, state: str, postalcode: str) -> DataFrame:
    """Distinct normalized addresses with a street, as stored in an answer table."""
    keyed = df.select(*address_key(F.col(street), F.col(city), F.col(state), F.col(postalcode), prefix=""))
    return keyed.filter(F.col("street").isNotNull()).distinct()


def lookup_addresses(addresses: DataFrame, winners: DataFrame) -> DataFrame:
    """Attach the winning answer (or NULLs) to already-normalized addresses."""
    cond = reduce(lambda a, b: a & b, [addresses[p].eqNullSafe(winners[p]) for p in ADDRESS_PARTS])
    out = addresses.join(winners, cond, "left")
    return out.select(*[addresses[p] for p in ADDRESS_PARTS], winners["lat"], winners["long"], winners["geo_method"])
