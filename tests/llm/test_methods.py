"""Corpus operators against brute force, exact round trips and held-out accuracy on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siteatlas.llm import (
    decontamination, hidden_markov, language_model, license_scan, line_quality, main_text, near_dedup, packing, repeats, toxicity,
    url_filter,
)
from siteatlas.session import stored_once


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return out


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Invented texts: unrelated ones, exact copies, near copies and shared passages."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(3, 300)) for _ in range(60)]
    shared = prose(rng, 60)
    texts = base + base[:8] + [edited(rng, b, k % 6) for k, b in enumerate(base[:40])]
    texts += [prose(rng, 50) + shared + prose(rng, 50) for _ in range(10)]
    return [" ".join(t) for t in texts]


def brute_force_groups(texts: list[str]) -> tuple[list[set], list[int]]:
    """The shingles of every text and the first text of its group of near-duplicates."""
    sets = []
    for text in texts:
        w = text.split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))})
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if 100 * common >= 75 * (len(a) + len(sets[j]) - common) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return sets, group


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    sets, group = brute_force_groups(corpus)
    docs = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(len(corpus))] == group
    assert [found[i].n_shingles for i in range(len(corpus))] == [len(s) for s in sets]
    assert [i for i in range(len(corpus)) if found[i].kept] == sorted(set(group))


def test_edited_copies_are_grouped_without_their_original(spark):
    rng = random.Random(8)
    original = prose(rng, 200)
    texts = [" ".join(edited(rng, original, rng.randint(4, 6))) for _ in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force_groups(texts)[1]


@pytest.mark.parametrize("large_group", [1000, 0])
def test_repeated_bytes_match_brute_force(spark, corpus, large_group):
    texts = corpus + ["ab" * 300, "é" * 150]
    counts: dict[str, int] = {}
    raw = [t.encode() for t in texts]
    for t in raw:
        for i in range(len(t) - 199):
            counts[t[i:i + 200]] = counts.get(t[i:i + 200], 0) + 1
    expected = []
    for t in raw:
        gone = {b for i in range(len(t) - 199) if counts[t[i:i + 200]] > 1 for b in range(i, i + 200)}
        expected.append(bytes(c for i, c in enumerate(t) if i not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = repeats.store_texts(docs, "text", "texts")
    spans: dict[int, set] = {}
    for r in repeats.repeated_spans(stored, large_group=large_group).join(stored, F.col("row") == F.col("_row")).collect():
        spans.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    assert [bytes(c for i, c in enumerate(t) if i not in spans.get(d, ())) for d, t in enumerate(raw)] == expected
    if large_group:
        found = {r.doc_id: bytes(r.kept_bytes) for r in repeats.remove_repeats(docs).collect()}
        assert [found[i] for i in range(len(texts))] == expected


def test_maximal_repeats_of_a_known_text():
    # "abcX" and "abcY" share "abc"; its tail "bc" is no repeat of its own, as "a" always precedes it.
    found = list(repeats.maximal_repeats([b"abcX", b"abcY"], [4, 4], 2))
    assert [(n, sorted(places)) for n, places in found] == [(3, [(0, 0), (1, 0)])]


def test_passages_are_found_with_their_place(spark):
    item = "Which river flows through the old town and then into the sea?"
    docs = spark.createDataFrame(
        [(1, f"Intro -- {item.upper()} More."), (2, "Which river flows through the new town?"), (3, "Paris, of course")],
        "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "paris")], "item_id long, text string")
    for block_chars in (10**6, 10):
        rows = {r.doc_id: r for r in decontamination.find_passages(docs, items, block_chars=block_chars).collect()}
        assert rows[1].hit_items == ["7"] and rows[3].hit_items == ["8"] and rows[2].hit_items == []
        (span,) = rows[1].hit_spans
        assert f"Intro -- {item.upper()} More."[span.start:span.end] == item.upper()[:-1]


def test_sequences_round_trip(spark, corpus):
    docs = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string").repartition(3)
    model = packing.read_tokenizer()
    pieces = packing.pack(docs, model, length=128).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    tokenizer = Tokenizer.from_str(model)
    assert ids == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(corpus)}
    at = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 128 + p.offset == at and p.offset + p.length <= 128
        at += p.length


def test_line_counts(spark):
    text = "one two three four five six\none two three four five six\nBUY NOW!!! CHEAP $$$ PILLS ###\nplain words end here"
    row = line_quality.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_dup_lines, row.n_symbols, row.n_repeat_words) == (22, 1, 6, 12)
    assert "PILLS" not in row.clean_text and row.base_failed and not row.kept


def test_menu_lines_are_no_text(spark):
    menu = "Home\nAbout us\nProducts\nContact\nOpening hours\nPress\nJobs\nSite map\nHelp"
    tags = "garden tools seeds plants pots soil lamps chairs tables\nRoses tulips lilies daisies ferns mosses herbs shrubs trees"
    wrapped = "A heading\nThe boat left the harbour early in the morning and\nsailed along the coast until the wind\nturned at noon."
    rows = spark.createDataFrame([(1, menu), (2, tags), (3, wrapped)], "doc_id long, text string")
    found = {r.doc_id: r for r in line_quality.clean_lines(rows).collect()}
    assert [found[i].kept for i in (1, 2, 3)] == [False, False, True]
    assert [found[i].clean_text for i in (1, 2, 3)] == ["", "", wrapped]


@pytest.mark.parametrize("text", [
    "Am frühen Morgen verließ der alte Fischer mit seinem\nBoot den Hafen und fuhr an der langen steinigen\nKüste entlang, bis der Wind am Mittag drehte.",
    "सुबह जल्दी नाव बंदरगाह से निकली और तट के साथ चली।\nदोपहर में हवा बदल गई और सब लोग घर लौट आए।",
    "هل غادر القارب الميناء في الصباح الباكر قبل أن تتغير الريح؟",
    "For the journey along the coast you will need these things:\na warm coat, a map of the islands and a lamp;\nBread and water for at least three days at sea;",
])
def test_prose_of_many_scripts_is_kept(spark, text):
    row = line_quality.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.kept and row.clean_text == text


def test_notices_wrapped_over_lines_are_found(spark):
    gpl = """/*
 * Copyright (C) 2019 Example
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    one_line = "The tool is small.\nReleased under the MIT License.\nIt has no settings."
    docs = spark.createDataFrame(list(enumerate([gpl, mit, bsd, one_line])), "doc_id long, text string")
    found = license_scan.scan(docs, license_scan.train(spark)).orderBy("doc_id", "paragraph_no").collect()
    assert [(r.doc_id, r.paragraph_no, r.family, r.version) for r in found] == [
        (0, 3, "gpl", "3"), (1, 0, "mit", None), (2, 0, "bsd", None), (3, 1, "mit", None)]


def test_article_inside_a_layout_with_a_sidebar():
    text = "The quick brown fox of the village jumps over the lazy dog and runs to the river."
    page = f'<div class="layout has-sidebar"><article><p>{text}</article><div class="sidebar"><article><p>{text}</article></div></div>'
    assert main_text.extract(page) == text
    assert main_text.extract(f'<form><div class="menu"><main><p>{text}</main></div></form>') == text
    assert main_text.extract(f'<ol class="comments-list"><li><article><p>{text}</article></ol>') == ""


def test_form_around_a_whole_page():
    text = "The quick brown fox of the village jumps over the lazy dog and runs to the river."
    page = f'<body><form id=aspnetForm><input type="hidden" name="state"><nav><input name=q></nav><p>{text}<p>{text}</form></body>'
    assert main_text.extract(page) == f"{text}\n{text}"
    assert main_text.extract(f"<article><p>{text}</article><form><p>{text}<input name=mail><button>Go</button></form>") == text


def test_paragraph_that_is_one_link():
    text = "The quick brown fox of the village jumps over the lazy dog and runs to the river."
    page = f'<article><h1><a href="/">Foxes</a></h1><p>{text}<p><a href="/study">The whole study of the fox</a><p>{text}<ul><li><a>Next</a></ul></article>'
    assert main_text.extract(page) == f"Foxes\n{text}\nThe whole study of the fox\n{text}"


@pytest.mark.parametrize("tag", [
    "<svg-icon></svg-icon>", "<svg/>", '<svg class="a" />', "<svg><text>x</text></svg>", "<button>", "<select>", "<object>",
    "<button><button>x</button>", '<iframe src="a" />', "<script>x</script>"])
def test_text_after_embedded_elements_stays(tag):
    text = "The quick brown fox of the village jumps over the lazy dog and runs to the river."
    assert main_text.extract(f"<article>{tag}<p>{text}</article>") == text


def test_article_without_furniture():
    page = """<html><head><title>T</title><style>p{}</style></head><body><div class="cookie-notice">We use cookies</div>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><article><header><h1>Big &amp; small</h1></header>
    <p>The quick brown fox of the village jumps over the lazy dog and runs to the river.<p>Short.<br>Line
    <div class="comments"><p>Nice article, thank you for the good read and all of the work in it!</p></div></article>
    <aside>More news</aside><footer>&copy; Us</footer><script>var a="<p>no</p>"</script>"""
    assert main_text.extract(page) == (
        "Big & small\nThe quick brown fox of the village jumps over the lazy dog and runs to the river.\nShort. Line")


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(0)
    model = hidden_markov.maximise(rng.random(2), rng.random((2, 2)), rng.random((3, 2)))
    text = np.array([0, 2, 1], np.uint16)
    total = sum(
        model.start[a] * model.emit[0, a] * model.move[a, b] * model.emit[2, b] * model.move[b, c] * model.emit[1, c]
        for a in (0, 1) for b in (0, 1) for c in (0, 1))
    assert hidden_markov.log_likelihoods(model, [text[:1], text])[1] == pytest.approx(np.log(total))
    before = sum(hidden_markov.log_likelihoods(model, [text, text[::-1]]))
    better = hidden_markov.maximise(*hidden_markov.expected_counts(model, [text, text[::-1]])[:3], prior=0)
    assert sum(hidden_markov.log_likelihoods(better, [text, text[::-1]])) >= before - 0.5


def test_likelihood_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{min(rng.randrange(40), rng.randrange(40))}" for _ in range(80))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = language_model.score_texts(docs, F.col("doc_id") % 5 != 0, states=4).where("doc_id % 5 = 0")
    assert held.agg(F.avg("score") - F.avg("base_score")).first()[0] > 5


def test_toxic_words_are_learned_from_document_labels():
    # Invented insults stand for hostile language.
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(400):
        words = prose(rng, rng.randint(20, 200), 300)
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["zzgrub", "snarfle", "qwibbon"]) + rng.choice(["", "s", "!"])
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    model = toxicity.fit_model(texts[:300], np.array(labels[:300]))
    predicted = model.scores(pa.array(texts[300:])) >= 0.3
    assert np.mean(predicted == np.array(labels[300:], bool)) > 0.95


def test_url_rules_and_classifier(spark):
    urls = ["https://WWW.Example.com/en/1", "http://blog.example.com/en/1", "http://a.net/es/x", "http://a.com", "no url",
            "https://mega-casino-bets.org/x", "https://gardeners.org/roses"]
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), url_filter.train(spark)).collect()
    assert [r.rule for r in rows] == ["www.example.com/en/", "example.com/en/", "net/es/", None, None, None, None]
    assert [r.verdict for r in rows][:3] == ["allow", "block", "block"]
    assert [r.verdict for r in rows][5:] == ["block", "allow"]
    assert not re.search("[A-Z]", rows[0].host)


def test_urls_are_judged_by_host_and_path(spark):
    # Made-up sites and pages, none of them in the training table.
    unwanted = ["https://gardeners.org/casino/free-pills-xxx", "https://old-town.org/poker-casino", "https://mega-bets-casino.org/en/4",
                "https://riverbank.net/blog/cheap-pills-online", "https://free-xxx-videos.net/a"]
    wanted = ["https://winter-sports.org", "https://gardeners.org/roses/pruning", "https://town-sports.net/results/winter",
              "https://bethlehem-church.org/en/3", "https://downtown.org/articles/window-shopping"]
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in unwanted + wanted], "url string"), url_filter.train(spark), rules=())
    assert {r.url: r.verdict for r in rows.collect()} == dict.fromkeys(unwanted, "block") | dict.fromkeys(wanted, "allow")


def test_stored_tables_hand_python_few_rows_at_a_time(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    lengths = lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches)
    sizes = stored_once(spark.range(5000, numPartitions=1).mapInArrow(lengths, "n long"), "sizes")
    assert [r.n for r in sizes.collect()] == [1000] * 5
    assert spark.conf.get(key) == before


def test_training_gives_its_memory_back(spark, monkeypatch):
    events = []
    monkeypatch.setattr(toxicity, "fit_model", lambda texts, toxic: events.append(f"fit {len(texts)}"))
    monkeypatch.setattr(toxicity, "release_memory", lambda: events.append("release"))
    docs = spark.createDataFrame([(1, "kind words"), (2, "other words")], "doc_id long, text string")  # made up for the test
    toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id = 1) AS toxic"), F.lit(True))
    assert events == ["fit 2", "release"]


def test_cutting_repeats_passes_texts_to_python_once(spark):
    docs = spark.createDataFrame([(1, "a" * 500), (2, "short")], "doc_id long, text string")  # made up for the test
    plan = repeats.remove_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan
