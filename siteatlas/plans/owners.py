"""Match license owners to a list of residents, to tell which accounts are likely Black-owned.

Owners and residents are compared by first name, last name and ZIP code. Each of
these counts as one difference: a letter added, dropped or changed in the
first or in the last name, an initial in place of the first name, and a ZIP code
that none of the account's licenses has.

================  ===========
Differences       Label
================  ===========
none              ``strong``
one               ``probable``
two               ``possible``
================  ===========

Many people share a name, so an owner is never tied to one of them: the score is
the share of Black residents among all who fit the owner equally well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteatlas.functions.numeric import ratio
from siteatlas.functions.text import strip_blanks
from siteatlas.operators.fuzzy import edits, searched_halves, stored_halves
from siteatlas.operators.joins import DEFAULT_HOT_KEY_ROWS, broadcast_if_bounded, skew_split_join
from siteatlas.plans.registries import BLACK_OWNED_ETHNICITIES
from siteatlas.session import stored_once

LABELS = ("strong", "probable", "possible")
# Score from which an account counts as likely Black-owned.
LIKELY_SHARE = 0.5
# Pairs of similar first or last names (about 60 bytes each) that may be broadcast.
MAX_BROADCAST_SPELLINGS = 1_000_000


def plain_name(name: Column) -> Column:
    """Letters only, upper-cased: hyphens, blanks and signs make no difference. NULL when none are left."""
    return F.nullif(F.regexp_replace(F.upper(name), r"\P{L}", ""), F.lit(""))


def is_black(ethnicity: Column) -> Column:
    """Whether a stated ethnicity is Black, in any letter case; unknown counts as no."""
    return F.coalesce(F.upper(strip_blanks(ethnicity)).isin([e.upper() for e in BLACK_OWNED_ETHNICITIES]), F.lit(False))


def similar_words(searched: DataFrame, stored: DataFrame, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Pairs of words at most one edit apart: ``word``, ``their_word`` and ``edits`` (0 or 1).

    Both tables have one column, of distinct words.
    """
    left = searched.toDF("word").select("word", F.explode(searched_halves(F.col("word"))).alias("key"))
    right = stored.toDF("their_word").select("their_word", F.explode(stored_halves(F.col("their_word"))).alias("their_key"))
    pairs = skew_split_join(left, right, "key", "their_key", hot_key_rows=hot_key_rows)
    pairs = pairs.select("word", "their_word", edits(F.col("word"), F.col("their_word")).alias("edits"))
    return pairs.filter(F.col("edits").isNotNull()).distinct()


def similar_names(searched: DataFrame, stored: DataFrame, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Pairs of full names with at most one difference in each part.

    Both tables hold distinct names (``first``, ``last``), so a name borne by
    many people is compared once. Far fewer first and last names are in use than
    full names: those are compared, and a full name then only looks up the
    spellings found for its parts. Returns ``first``, ``last``, ``their_first``,
    ``their_last`` and ``differences`` (0 to 2).
    """
    def spellings(part: str) -> DataFrame:
        return similar_words(searched.select(part).distinct(), stored.select(part).distinct(), hot_key_rows)

    def look_up(names: DataFrame, part: str, found: DataFrame) -> DataFrame:
        found, small = broadcast_if_bounded(stored_once(found, "spellings"), MAX_BROADCAST_SPELLINGS)
        if small:
            return names.join(found, names[part] == found["word"]).drop("word")
        return skew_split_join(names, found, part, "word", hot_key_rows=hot_key_rows).drop("word")

    # An initial looks up all first names that begin with it, under a key that is no name.
    initial = F.concat(F.lit("."), F.substring("first", 1, 1))
    initials = searched.filter(F.length("first") == 1).select(F.col("first").alias("word"), initial.alias("their_word"), F.lit(1).alias("edits"))
    asked = look_up(searched, "first", spellings("first").union(initials.distinct())).withColumnsRenamed({"their_word": "key", "edits": "differences"})
    asked = look_up(asked, "last", spellings("last")).withColumnRenamed("their_word", "their_last")
    asked = asked.withColumn("differences", F.col("differences") + F.col("edits")).drop("edits")
    known = stored.select(F.explode(F.array("first", initial)).alias("key"), F.col("first").alias("their_first"), F.col("last").alias("their_last"))
    pairs = asked.join(known, ["key", "their_last"])
    # A person listed under the initial itself was found as an equal name.
    pairs = pairs.filter((F.col("key") == F.col("their_first")) | (F.col("first") != F.col("their_first")))
    return pairs.select("first", "last", "their_first", "their_last", "differences")


def match_owners(owners: DataFrame, licenses: DataFrame, residents: DataFrame, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Owners with the residents that fit them best: how well, how many, and how many of these are Black.

    Returns ``owner_id``, ``account_number``, ``differences``, ``n_residents``
    and ``n_black``. Owners without a person's name, and those nobody fits, are
    left out. A resident listed twice counts twice.
    """
    named = owners.select("owner_id", "account_number", plain_name(F.col("owner_first")).alias("first"), plain_name(F.col("owner_last")).alias("last"))
    named = named.dropna(subset=["first", "last"])
    people = residents.select(
        plain_name(F.col("first_name")).alias("their_first"), plain_name(F.col("last_name")).alias("their_last"),
        F.substring("zip", 1, 5).alias("zip"), is_black(F.col("ethnicity")).alias("black"),
    ).dropna(subset=["their_first", "their_last"])
    name = ["their_first", "their_last"]
    by_zip = stored_once(people.groupBy(*name, "zip").agg(F.count(F.lit(1)).alias("n"), F.count_if("black").alias("n_black")), "namesakes")
    everywhere = by_zip.groupBy(*name).agg(F.sum("n").alias("n"), F.sum("n_black").alias("n_black"))
    pairs = stored_once(similar_names(
        named.select("first", "last").distinct(),
        everywhere.select(*[F.col(c).alias(c.removeprefix("their_")) for c in name]), hot_key_rows), "similar_names")

    zips = licenses.select("account_number", F.substring("zip_code", 1, 5).alias("zip")).dropna().distinct()
    # Residents of a name who live elsewhere add a difference. Those who live in the account's ZIP codes are among all
    # of that name too, but then the owner has a better fit, and the larger count plays no part.
    found = named.join(pairs, ["first", "last"])
    nearby = found.join(zips, "account_number").join(by_zip, [*name, "zip"])
    anywhere = found.filter("differences < 2").join(everywhere, name).withColumn("differences", F.col("differences") + 1)
    columns = ["owner_id", "account_number", "differences", "n", "n_black"]
    fits = nearby.select(*columns).unionByName(anywhere.select(*columns))
    fits = fits.groupBy("owner_id", "account_number", "differences").agg(F.sum("n").alias("n_residents"), F.sum("n_black").alias("n_black"))
    best = fits.groupBy("owner_id", "account_number").agg(F.min(F.struct("differences", "n_residents", "n_black")).alias("best"))
    return best.select("owner_id", "account_number", "best.*")


def account_matches(owner_matches: DataFrame) -> DataFrame:
    """One row per account: the match of its best-fitting owner, and whether it is likely Black-owned.

    Among equally good fits the highest score counts, then the lowest
    ``owner_id``. The columns include those of the stored match list, so the
    result can stand in for it.
    """
    score = ratio(F.col("n_black"), F.col("n_residents"))
    best = F.min_by(F.struct("owner_id", "differences", "n_residents", score.alias("score")), F.struct("differences", -score, "owner_id"))
    rows = owner_matches.groupBy("account_number").agg(best.alias("best"))
    return rows.select(
        "account_number", F.element_at(F.array(*map(F.lit, LABELS)), (F.col("best.differences") + 1).cast("int")).alias("match_label"),
        F.col("best.score").alias("match_score"), F.col("best.owner_id").alias("owner_id"), F.col("best.n_residents").alias("n_residents"),
        (F.col("best.score") >= LIKELY_SHARE).alias("likely_black_owned"))
