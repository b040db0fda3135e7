"""Owners to residents and addresses to streets: planted misspellings, and the same pairs as comparing all names."""

from __future__ import annotations

import os
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from siteatlas.operators.fuzzy import edits, searched_halves, stored_halves
from siteatlas.operators.joins import skew_split_join
from siteatlas.plans import owners
from siteatlas.plans.street_geocode import geocode_along_streets

SEGMENT = ("segment_id long, pre_dir string, street_name string, street_type string, left_from int, left_to int, "
           "right_from int, right_to int, geometry array<struct<x: double, y: double>>")
ADDRESS = "street string, city string, state string, postalcode string"


def test_words_within_one_edit_share_a_half(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(120)}
    table = spark.createDataFrame([(w,) for w in words], "a string")
    pairs = table.crossJoin(table.withColumnRenamed("a", "b"))
    shared = F.arrays_overlap(searched_halves(F.col("a")), stored_halves(F.col("b")))
    assert pairs.filter((F.levenshtein("a", "b") <= 1) & ~shared).count() == 0
    assert pairs.filter((F.levenshtein("a", "b") > 1) & edits(F.col("a"), F.col("b")).isNotNull()).count() == 0


def test_owners_get_the_stated_labels(spark):
    # Invented people.
    residents = [("Mary", "Stone-Hill", "60601-1234", "African American"), ("Mary", "Stonehill", "60601", "Asian"),
                 ("Peter", "Winterman", "60602", " african american"), ("Paula", "Autumn", "60603", None), (None, "Autumn", "60603", "Asian")]
    accounts = [(1, "a", "MARY ", "stone hill"), (2, "b", "M", "Stonehill"), (3, "c", "Peter", "Wintermann"), (4, "d", "Petar", "Wintermann"),
                (5, "e", "Pauline", "Autumn"), (6, "f", None, None), (7, "g", "Petr", "Wintermann"), (8, "a", "Paul", "Autumn")]
    licenses = [("a", "60601"), ("b", "60601-9999"), ("c", "60699"), ("d", "60602"), ("e", "60603"), ("g", "60699"), ("a", None), ("a", "60601")]
    rows = owners.match_owners(
        spark.createDataFrame(accounts, "owner_id long, account_number string, owner_first string, owner_last string"),
        spark.createDataFrame(licenses, "account_number string, zip_code string"),
        spark.createDataFrame(residents, "first_name string, last_name string, zip string, ethnicity string"), hot_key_rows=2)
    found = {r.account_number: (r.match_label, r.match_score, r.owner_id, r.likely_black_owned) for r in owners.account_matches(rows).collect()}
    assert found == {"a": ("strong", 0.5, 1, True), "b": ("probable", 0.5, 2, True), "c": ("possible", 1.0, 3, True), "d": ("possible", 1.0, 4, True)}


def test_similar_names_equal_comparing_all(spark, data_root):
    people = spark.read.parquet(os.path.join(data_root, "odd", "residents.parquet"))
    theirs = {(r[0], r[1]) for r in people.select(owners.plain_name(F.col("first_name")), owners.plain_name(F.col("last_name"))).dropna().collect()}
    rng = random.Random(5)
    theirs = set(rng.sample(sorted(theirs), 300))

    def misspelled(word: str) -> str:
        at = rng.randrange(len(word))
        return rng.choice([word[:at] + word[at + 1:], word[:at] + "Q" + word[at:], word[:at] + "Q" + word[at + 1:], word, word[0]]) or word

    ours = {(misspelled(a), b if rng.random() < .5 else misspelled(b)) for a, b in theirs}

    def apart(a: str, b: str) -> int | None:
        near = a in {b, *(b[:i] + b[i + 1:] for i in range(len(b)))} or b in {a[:i] + a[i + 1:] for i in range(len(a))} or (
            len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)
        return 0 if a == b else 1 if near and min(len(a), len(b)) >= 4 else None

    want = set()
    for (a, b), (c, d) in product(ours, theirs):
        first = apart(a, c) if apart(a, c) is not None else 1 if len(a) == 1 and c.startswith(a) else None
        if first is not None and apart(b, d) is not None:
            want.add((a, b, c, d, first + apart(b, d)))
    got = owners.similar_names(spark.createDataFrame(sorted(ours), "first string, last string"),
                               spark.createDataFrame(sorted(theirs), "first string, last string"), hot_key_rows=5)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 200


def test_addresses_are_placed_along_their_segment(spark):
    segments = [
        (7, "N", "Maple", "ST", 101, 199, 100, 198, [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0)]),
        (5, "N", "MAPLE", "ST", 299, 201, None, None, [(5.0, 5.0), (5.0, 6.0)]),
        (4, "N", "MAPLES", "ST", 101, 199, 100, 198, [(9.0, 9.0), (9.0, 8.0)]),
        (3, "S", "MAPLE", "ST", 101, 199, 100, 198, [(8.0, 8.0), (8.0, 8.0)]),
        (9, "N", "MAPLE", "ST", 150, 150, None, None, [(3.0, 3.0)]),
    ]
    asked = {
        "101 N MAPLE ST": (0.0, 0.0, 7, 0), "199 N MAPLE ST STE 4": (1.0, 1.0, 7, 0), "149 N MAPEL ST": None, "150 N MAPL ST": (0.0, 1.0204081632653061, 7, 1),
        "299 N MAPLE ST": (5.0, 5.0, 5, 0), "249 N MAPLE ST": (5.0, 5.510204081632653, 5, 0), "250 N MAPLE ST": None, "101 N MAPLEZ ST": (9.0, 9.0, 4, 1),
        "100 S MAPLE ST": (8.0, 8.0, 3, 0), "MAPLE ST": None, "100 N MAPLE AVE": None}
    rows = [(s, "CHICAGO", "IL", "60601") for s in asked] + [("101 N MAPLE ST", "ELSEWHERE", "IL", None), ("101 N MAPLE ST", None, None, None)]
    found = geocode_along_streets(spark.createDataFrame(rows, ADDRESS), spark.createDataFrame(segments, SEGMENT), hot_key_rows=1).collect()
    assert len(found) == len(rows)
    places = {(r.street, r.city): r.segment_id and (r.long, r.lat, r.segment_id, r.edits) for r in found}
    assert places["101 N MAPLE ST", "ELSEWHERE"] is None and places["101 N MAPLE ST", None] == asked["101 N MAPLE ST"]
    for street, want in asked.items():
        if street != "150 N MAPL ST":
            assert places[street, "CHICAGO"] == (want and pytest.approx(want)), street


def test_misspelled_known_addresses_come_back(spark, data_root):
    segments = spark.read.parquet(os.path.join(data_root, "sf0.001", "street_segments.parquet"))
    # Names of four letters would be left with three, too few to count as misspelled.
    rows = segments.filter("right_from is not null and length(street_name) > 4").orderBy(F.hash("segment_id")).limit(300).collect()
    asked = {}
    for r in rows:
        name = r.street_name.upper()
        at = r.segment_id % len(name)
        asked[f"{r.right_from} {r.pre_dir} {name[:at]}{name[at + 1:]} {r.street_type}"] = r
    found = geocode_along_streets(spark.createDataFrame([(s, None, None, None) for s in asked], ADDRESS), segments).collect()
    # A dropped letter can also lead to another street's name, and some segments are drawn twice, slightly apart.
    near = [abs(f.long - asked[f.street].geometry[0].x) + abs(f.lat - asked[f.street].geometry[0].y) < 0.001 for f in found if f.segment_id]
    assert len(near) == len(asked) and sum(near) >= 0.95 * len(near)


def test_full_names_are_not_copied_for_every_part_of_a_word(spark, monkeypatch):
    joined = []

    def counted(left, *args, **kwargs):
        joined.append(left.count())
        return skew_split_join(left, *args, **kwargs)

    monkeypatch.setattr(owners, "skew_split_join", counted)
    firsts, lasts = (spark.range(n).select(F.translate(F.format_string("%s%03d", F.lit(start), "id"), "0123456789", "ABCDEFGHIJ").alias(part))
                     for n, start, part in ((20, "KLM", "first"), (100, "XYZVW", "last")))
    names = firsts.crossJoin(lasts)
    pairs = owners.similar_names(names, names)
    # Each name has one letter in ten of any place changed to the nine others: 1 + 9 + 1 first names, 1 + 9 + 9 last names.
    assert pairs.count() == 2000 * 11 * 19
    assert sum(joined) < 2000
