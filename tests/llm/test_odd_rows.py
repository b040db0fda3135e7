"""Every corpus operator on missing, empty, long and repeated texts, extra columns and empty tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteatlas.llm import (
    decontamination, language_model, license_scan, line_quality, main_text, near_dedup, packing, repeats, toxicity, url_filter,
)
from siteatlas.llm.attention_gru import AttentionGru

LONG = " ".join(f"w{i}" for i in range(60_000))
# The extra columns carry names that operators use themselves.
SCHEMA = "doc_id long, text string, score string, row int, start int, node int, `key` string"
ROWS = [
    (1, None, "a", 1, 1, 1, "k"),
    (2, "", "a", 1, 1, 1, None),
    (3, " \n\t ", None, 1, 1, 1, "k"),
    (4, "one two", "b", 1, 1, 1, "k"),
    (4, "one two", "b", 1, 1, 1, "k"),
    (None, "one two", "b", None, 1, 1, "k"),
    (5, LONG, "c", 1, None, 1, "k"),
    (6, "été ñandú 東京 \x00 end", "c", 1, 1, 1, "k"),
]


def network() -> toxicity.ToxicityModel:
    return toxicity.ToxicityModel(AttentionGru(np.zeros(toxicity.SLOTS), np.zeros(toxicity.SLOTS)))


def items(spark):
    return spark.createDataFrame([(1, "two"), (None, "one"), (2, None), (3, "")], "item_id long, text string")


OPERATORS = {
    "near duplicates": lambda s, d: near_dedup.near_duplicates(d),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, network()),
    "likelihood": lambda s, d: language_model.score_texts(d, F.lit(True)),
    "main text": lambda s, d: main_text.extract_main_text(d, "text", "main"),
    "repeats": lambda s, d: repeats.remove_repeats(d),
    "decontamination": lambda s, d: decontamination.find_passages(d, items(s)),
    "line quality": lambda s, d: line_quality.clean_lines(d),
    "url": lambda s, d: url_filter.judge_urls(d, url_filter.train(s), "text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_rows_stay_and_empty_tables_work(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    out = OPERATORS[name](spark, docs)
    rows = out.collect()
    assert len(rows) == len(ROWS)
    assert {"doc_id", "row", "node", "key"} <= set(out.columns)
    assert len(set(out.columns)) == len(out.columns)
    assert OPERATORS[name](spark, docs.limit(0)).count() == 0


def test_packing_keeps_every_token_of_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    pieces = packing.pack(docs, packing.read_tokenizer()).collect()
    # Missing and empty texts are their end alone.
    assert sorted(p.doc_tokens for p in pieces if p.doc_id in (1, 2)) == [1, 1]
    ends = [p for p in pieces if p.start + p.length == p.doc_tokens]
    assert len(ends) == len(ROWS)
    assert packing.pack(docs.limit(0), packing.read_tokenizer()).count() == 0


def test_license_scan_of_odd_rows(spark):
    docs = spark.createDataFrame([*ROWS, (7, "x\nReleased under the MIT License.", None, 1, 1, 1, "k")] * 2, SCHEMA)
    found = license_scan.scan(docs, license_scan.train(spark)).collect()
    assert [(r.doc_id, r.paragraph_no, r.family) for r in found] == [(7, 1, "mit")] * 2


def test_one_of_repeated_rows_is_kept(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    rows = near_dedup.near_duplicates(docs).where("text = 'one two'").collect()
    assert sum(r.kept for r in rows) == 1
    assert {r.component_id for r in rows} == {4}
