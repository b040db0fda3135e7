"""Draw the documents that read most like a target corpus.

Each text is described by its runs of one to three words, hashed into a fixed
number of buckets. A bucket's gain is the log ratio of its smoothed share in the
target texts to its share in all documents; a document's weight is the sum of
the gains of its features. Adding Gumbel noise to the weights and taking the
highest scores draws without replacement in proportion to the ratios, so common
kinds of text stay in the draw.

Texts are scanned once. What is stored of each is its sorted buckets as
compressed steps, from which both the corpus counts and the weights are taken.
"""

from __future__ import annotations

import operator
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from siteatlas.operators.tables import sequential_id
from siteatlas.session import stored_once
from siteatlas.sources.tables import read_table

# Words are runs of digits, ASCII letters and everything beyond ASCII; all else separates them. A-Z count as a-z.
_FOLDED = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# At each word's start: the word, and the one and two words after it, each with the space before it.
RUNS = regex.compile(rb"(?<![^ ])([^ ]++)(?:( [^ ]++)( [^ ]++)?)?")
# Rows of one range partition when documents are put in order of their scores.
ROWS_PER_PARTITION = 5_000_000
ADDED = ("n_words", "n_features", "weight", "score", "rank")


def feature_hashes(text: str) -> tuple[int, np.ndarray]:
    """Number of words, and the CRC-32 of every run of one to three words joined by single spaces."""
    line = re.sub(rb"  +", b" ", text.encode("utf-8", "replace").translate(_FOLDED)).strip(b" ")
    found, crc32 = array("I"), zlib.crc32
    for one, two, three in map(operator.methodcaller("groups"), RUNS.finditer(line, overlapped=True)):
        h = crc32(one)
        found.append(h)
        if two:  # a longer run's checksum goes on from the shorter one's
            h = crc32(two, h)
            found.append(h)
            if three:
                found.append(crc32(three, h))
    return line.count(b" ") + bool(line), np.frombuffer(found, np.uint32)


def with_features(docs: DataFrame, text_col: str, buckets: int) -> DataFrame:
    """Replace the text by ``n_words``, ``n_features`` and ``steps``: its buckets in order, as compressed differences."""
    kept = [f for f in docs.schema if f.name != text_col]
    schema = StructType(kept + StructType.fromDDL("n_words long, n_features long, steps binary").fields)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            words, features, steps = [], [], []
            for text in batch.column(batch.schema.get_field_index(text_col)):
                n, hashes = feature_hashes(text.as_py() or "")
                words.append(n)
                features.append(len(hashes))
                steps.append(packer.compress(np.diff(np.sort(hashes % buckets), prepend=0).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
                + [pa.array(words, pa.int64()), pa.array(features, pa.int64()), pa.array(steps, pa.binary())],
                names=schema.names)

    return docs.mapInArrow(scan, schema)


def _buckets(packed: bytes, unpacker: zstandard.ZstdDecompressor) -> np.ndarray:
    return np.cumsum(np.frombuffer(unpacker.decompress(packed), "<u4"), dtype=np.int64)


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """Features of the whole table in each bucket; one number for each bucket reaches the session's own process."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, unpacker = np.zeros(buckets, np.int64), zstandard.ZstdDecompressor()
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(_buckets(packed.as_py(), unpacker), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in featured.select("steps").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    size, s, t = len(corpus), corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def score_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    buckets: int = 10_000, seed: int = 42, keep_text: bool = True) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` (the weight with its Gumbel noise) to every document.

    ``target`` holds the texts to resemble, in a column of the same name.
    Missing and empty texts have no features and weight 0. The noise depends on
    the seed and the id alone, so repeated rows score alike; a missing id counts
    as empty text. Input columns with the names of added ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ADDED and (keep_text or c != text_col)]
    # The input's columns travel inside one, where their names cannot clash with any other.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), F.col(f"`{id_col}`").alias("id"),
                       F.col(f"`{text_col}`").alias("text"))
    stored = stored_once(with_features(rows, "text", buckets), "features")
    wanted = with_features(target.select(F.col(f"`{text_col}`").alias("text")), "text", buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(stored, buckets), bucket_counts(wanted, buckets)))

    def weigh(steps: pd.Series) -> pd.Series:
        unpacker = zstandard.ZstdDecompressor()
        return pd.Series([int(gains.value[_buckets(s, unpacker)].sum()) for s in steps], dtype="int64")

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.ln(-F.ln(uniform))).cast("long")
    weighed = stored.withColumn("weight", F.pandas_udf(weigh, "long")("steps"))
    return weighed.select("doc.*", "n_words", "n_features", "weight", (F.col("weight") + noise).alias("score"))


def draw(scored: DataFrame, percent: int = 5, min_words: int = 20, id_col: str = "doc_id") -> DataFrame:
    """Add ``rank``: 1, 2, 3 ... for the highest scores, missing for documents not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    rounded down; equal scores go by the smaller id, and rows equal in both in
    any order. All rows stay.
    """
    scored = stored_once(scored, "scores")
    total, fit = scored.agg(F.count(F.lit(1)), F.count_if(F.col("n_words") >= min_words)).first()
    order = [(F.col("row.n_words") >= min_words).desc(), F.col("row.score").desc(), F.col(f"row.`{id_col}`").asc_nulls_last()]
    parts = max(int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // ROWS_PER_PARTITION))
    ranked = sequential_id(scored.select(F.struct("*").alias("row")), order, "rank", parts)
    return ranked.select("row.*", F.when(F.col("rank") <= fit * percent // 100, F.col("rank")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, id_col: str = "doc_id",
             text_col: str = "text", buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Every document with its weight, score and rank in the draw; see ``score_documents`` and ``draw``."""
    return draw(score_documents(docs, target, id_col, text_col, buckets, seed), percent, min_words, id_col)


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of ``documents``, drawn for their likeness to the ``benchmark`` texts; all documents are returned."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, read_table(spark, data_dir, "benchmark"), keep_text=False)
    return draw(scored).select("doc_id", "n_features", "weight", "score", "rank")
