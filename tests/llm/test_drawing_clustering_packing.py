"""Importance draws, centroid clusters and best-fit packing against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siteatlas.llm import best_fit, centroids, importance
from siteatlas.llm.packing import read_tokenizer

LONG = " ".join(f"w{i}" for i in range(60_000))
TEXTS = [
    None, "", " \n\t", "one", "One, TWO; three", "été ñandú 東京 été ñandú 東京", "a" * 5000, LONG, "one two " * 40, "one two " * 40,
    "x\x00y-z_0 9", "Straße ΣΑΣ İstanbul it's we'll 2024 ½ é <|endoftext|> end"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    return TEXTS + [" ".join(f"{rng.choice('abc')}{rng.randrange(30)}" for _ in range(rng.randint(1, 900))) for _ in range(300)]


def table(spark, texts, **extra):
    # The extra columns carry names that the operators use themselves.
    rows = [(i, t, "s", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, doc int, row int").repartition(5)


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def test_draw_matches_plain_python(spark, texts):
    target = [None, "", "one two three", "b1 b2 b3 one"]
    found = {r.doc_id: r for r in importance.resample(table(spark, texts), table(spark, target)).collect()}
    own = {i: features(t) for i, t in enumerate(texts)}
    s, t = Counter(b for _, f in own.values() for b in f), Counter(b for x in target for b in features(x)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000)))) for b in s}
    scores = {}
    for i, (_, f) in own.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = sum(gain[b] for b in f) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    fit = [i for i, (n, _) in own.items() if n >= 20]
    drawn = sorted(fit, key=lambda i: (-scores[i], i))[:5 * len(fit) // 100]
    assert [found[i].n_features for i in own] == [len(f) for _, f in own.values()]
    assert [found[i].score for i in own] == [scores[i] for i in own]
    assert {i: r.rank for i, r in found.items() if r.rank} == {i: n for n, i in enumerate(drawn, 1)}
    assert [found[i].text for i in own] == texts and found[3].doc == 1


def test_draw_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one " * 30), (1, "one " * 30), (1, "one " * 30)] * 20, "doc_id long, text string")
    rows = importance.resample(docs, docs.limit(0)).collect()
    assert len(rows) == 60 and sorted(r.rank for r in rows if r.rank) == [1, 2, 3]
    assert importance.resample(docs.limit(0), docs).count() == 0


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int):
    """Clusters by comparing every vector with every centroid in Python integers."""
    centres = [vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for i, v in vectors.items()}

    for _ in range(rounds):
        members = defaultdict(list)
        for i, (_, n) in assign().items():
            members[n].append(vectors[i])
        centres = [[sum(x) // len(members[n]) for x in zip(*members[n])] if members[n] else c for n, c in enumerate(centres)]
    return assign(), centres


def test_clusters_match_plain_python(spark):
    rng = random.Random(6)
    # Few distinct values make equal distances and empty clusters common.
    rows = [(i, [rng.choice([-0.01, 0.0, 0.01, 0.5]) for _ in range(8)], "x") for i in range(400)]
    bad = [(900, None), (901, []), (902, [0.0] * 7), (903, [0.0] * 7 + [None]), (904, [0.0] * 7 + [math.nan]), (905, [math.inf] * 8)]
    table = spark.createDataFrame(rows + [(i, v, "x") for i, v in bad], "vec_id long, embedding array<float>, cluster string").repartition(4)
    found = {r.vec_id: r for r in centroids.cluster_vectors(table, size=8, k=30).collect()}
    vectors = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows}
    expected, centres = plain_clusters(vectors, 30, 5)
    assert {i: (r.distance, r.cluster) for i, r in found.items()} == expected
    inertia = Counter()
    for distance, n in expected.values():
        inertia[n] += distance
    for r in found.values():
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [3.0, 3.0])], "vec_id long, embedding array<double>")
    assert sorted(r.distance for r in centroids.cluster_vectors(few, size=2).collect()) == [0, 0, 0]
    assert centroids.cluster_vectors(few.limit(0), size=2).count() == 0
    assert centroids.cluster_vectors(few, size=3).count() == 0
    with pytest.raises(Exception, match="squared distances would overflow"):
        centroids.cluster_vectors(few.withColumn("embedding", F.array(F.lit(1e9), F.lit(0.0))), size=2).count()


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_word_ids_equal_the_tokenizer(vocabulary):
    encoder, tokenizer, rng = best_fit.WordEncoder(vocabulary), Tokenizer.from_str(vocabulary), random.Random(9)
    letters = "abcdeST '’.,!?09\n\t  éÉßΣσİıñ東京한국जिन्दगी᷺̣́Å½Ⅷ🙂"
    for text in [t for t in TEXTS if t] + ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(5000)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("group_pieces", [8192, 9])
def test_packed_documents_round_trip(spark, texts, vocabulary, monkeypatch, group_pieces):
    monkeypatch.setattr(best_fit, "GROUP_PIECES", group_pieces)
    pieces = best_fit.pack_best_fit(table(spark, texts), vocabulary).collect()
    tokenizer, ids = Tokenizer.from_str(vocabulary), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert (p.start, p.length) == (len(ids[p.doc_id]), len(p.ids) // 4) and p.start == 2048 * p.piece
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    least = -(-sum(p.length for p in pieces) // 2048)
    assert len(sequences) <= least * (1.02 if group_pieces > 9 else 1.1) + 1


def test_packing_of_no_documents(spark, vocabulary):
    assert best_fit.pack_best_fit(table(spark, ["x"]).limit(0), vocabulary).count() == 0


def test_best_fit_takes_the_fullest_bin_with_room():
    bins, offsets, fills = best_fit.best_fit(np.array([5, 6, 4, 3, 2]), 10)
    assert bins.tolist() == [1, 0, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8] and fills.tolist() == [10, 10]
