"""Likelihood of documents under a hidden Markov language model.

Word counts cover the whole training corpus. Frequent words are symbols of
their own; the others share one symbol and are told apart by their counts. Each
Baum-Welch round gathers expected counts from all partitions, and a scaled
forward pass then gives the exact probability of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from siteatlas.llm.hidden_markov import Model, expected_counts, log_likelihoods, maximise, starting_model
from siteatlas.llm.text_arrays import blocks, words
from siteatlas.session import stored_once
from siteatlas.sources.tables import read_table

END = 0  # stands for the end of a text among the word hashes
RARE = 0  # symbol shared by all words without one of their own


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each word (``token``: its hash) and of the end of a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [words(block).hashes for block in blocks(batch.column(0))]
            found, n = np.unique(np.concatenate([*own, np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found.view(np.int64), END)), pa.array(np.append(n, len(batch)))], names=["token", "n"])

    return docs.select(text_col).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Word statistics of the training texts; words seen under ``least`` times are looked up by a join."""

    tokens: np.ndarray  # sorted hashes of the frequent words
    counts: np.ndarray
    symbols: np.ndarray  # symbol of each of them
    n_symbols: int
    least: int
    total: int
    distinct: int
    rare_mass: int  # sum of count + 1 over words without a symbol, and 1 for unseen words

    def frequencies(self) -> np.ndarray:
        """Occurrences of each symbol in the training texts."""
        out = np.bincount(self.symbols, self.counts, self.n_symbols)
        out[RARE] += self.total - out.sum()
        return out


def build_vocabulary(counts: DataFrame, max_words: int, max_symbols: int) -> Vocabulary:
    """Take the most frequent words whole count classes at a time, at most ``max_words`` of them."""
    # One row for each distinct count: their number grows at most with the square root of the corpus.
    classes = sorted(counts.groupBy("n").count().collect(), reverse=True)
    total, distinct = sum(n * k for n, k in classes), sum(k for _, k in classes)

    def least_count(limit: int) -> int:
        taken, least = 0, (classes[0][0] if classes else 0) + 1
        for n, k in classes:
            taken += k
            if taken > limit:
                break
            least = n
        return least

    least, least_symbol = least_count(max_words), least_count(max_symbols)
    known = counts.where(F.col("n") >= least).toArrow()
    tokens, n = (known.column(c).to_numpy() for c in ("token", "n"))
    order = np.argsort(tokens)
    tokens, n = tokens[order], n[order]
    own = n >= least_symbol
    symbols = np.where(own, np.cumsum(own), RARE).astype(np.uint16)
    rare_mass = total + distinct - int((n[own] + 1).sum()) + 1
    return Vocabulary(tokens, n, symbols, int(own.sum()) + 1, least, total, distinct, rare_mass)


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Texts as symbols, with the sums over word counts that their scores need.

    Adds ``_row``, ``_symbols`` (compressed), ``n_tokens``, ``_known``, ``_log``
    (sum of log10(count + 1)), ``_rare_log`` (the same over words without a
    symbol), ``_rare`` (how many those are) and ``_tail`` (words to look up).
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [f for f in docs.schema if f.name != text_col]
    schema = StructType(kept + StructType.fromDDL(
        "_row long, _symbols binary, n_tokens long, _known long, _log double, _rare_log double, _rare long, _tail array<long>"
    ).fields)

    def to_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, packer, row = shared.value, zstandard.ZstdCompressor(level=1), TaskContext.get().partitionId() << 36
        logs = np.log10(v.counts + 1.0)
        for batch in batches:
            for block in blocks(batch.column(batch.schema.get_field_index(text_col))):
                found = words(block)
                texts = len(block.offsets) - 1
                # Each text gets its end after its last word.
                tokens = np.insert(found.hashes.view(np.int64), found.offsets[1:], END)
                borders = found.offsets + np.arange(texts + 1)
                text = np.repeat(np.arange(texts), np.diff(borders))
                at = np.searchsorted(v.tokens, tokens)
                at[at == len(v.tokens)] = 0
                known = v.tokens[at] == tokens if len(v.tokens) else np.zeros(len(tokens), bool)
                symbols = np.where(known, v.symbols[at], RARE).astype(np.uint16) if len(v.tokens) else np.zeros(len(tokens), np.uint16)
                log = np.where(known, logs[at], 0.0) if len(v.tokens) else np.zeros(len(tokens))
                rare = symbols == RARE
                tally = lambda weights: pa.array(np.bincount(text, weights, texts))
                whole = lambda weights: pa.array(np.bincount(text, weights, texts).astype(np.int64))
                tail = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.bincount(text, ~known, texts))]).astype(np.int32)),
                    pa.array(tokens[~known]))
                packed = [packer.compress(symbols[a:b].tobytes()) for a, b in zip(borders, borders[1:])]
                part = batch.slice(block.first, texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(part.schema.get_field_index(f.name)) for f in kept]
                    + [pa.array(np.arange(row, row + texts)), pa.array(packed, pa.binary()), pa.array(np.diff(borders)),
                       whole(known), tally(log), tally(log * rare), whole(rare), tail],
                    names=schema.names)
                row += texts

    return docs.mapInArrow(to_symbols, schema)


def _sequences(packed: pa.Array) -> list[np.ndarray]:
    unpacker = zstandard.ZstdDecompressor()
    return [np.frombuffer(unpacker.decompress(p.as_py()), np.uint16) for p in packed]


def _portions(sequences: list[np.ndarray], tokens: int) -> Iterator[list[np.ndarray]]:
    """Groups of sequences with about so many symbols each."""
    group, size = [], 0
    for s in sequences:
        group.append(s)
        size += len(s)
        if size >= tokens:
            yield group
            group, size = [], 0
    if group:
        yield group


def train(encoded: DataFrame, frequencies: np.ndarray, states: int = 8, rounds: int = 12, settled: float = 0.005,
          piece: int = 512) -> Model:
    """Baum-Welch over all rows of ``encoded``, from the symbols' ``frequencies`` in them.

    Each round adds up expected counts over every text. Training ends when a round
    gains less than ``settled`` a token in log likelihood over the one before,
    or after ``rounds``. Long texts are learned from in pieces of ``piece`` symbols.
    """
    spark, n_symbols = encoded.sparkSession, len(frequencies)
    cut = lambda sequences: [s[a:a + piece] for s in sequences for a in range(0, len(s), piece)]
    names = [f"s{k}" for k in range(states)]
    ddl = ", ".join(["place long"] + [f"{c} double" for c in names])
    rows = 2 + states + n_symbols
    model, before = starting_model(frequencies, states), -np.inf

    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            # One row for the likelihood, one for the starts, one for each state's moves, one for each symbol.
            counts = np.zeros((rows, states))
            for batch in batches:
                for at in range(0, len(batch), 2000):
                    for group in _portions(cut(_sequences(batch.column(0).slice(at, 2000))), 500_000):
                        *found, likelihood = expected_counts(shared.value, group)
                        counts[0, 0] += likelihood
                        counts[1:] += np.vstack(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(rows))] + [pa.array(c) for c in counts.T], names=["place", *names])

        summed = encoded.select("_symbols").mapInArrow(expect, ddl).groupBy("place").agg(*[F.sum(c).alias(c) for c in names])
        table = summed.toArrow()
        shared.unpersist()
        if not len(table):
            break
        counts = np.zeros((rows, states))
        counts[table.column("place").to_numpy()] = np.stack([table.column(c).to_numpy() for c in names], axis=1)
        model = maximise(counts[1], counts[2:2 + states], counts[2 + states:])
        likelihood = counts[0, 0] / max(frequencies.sum(), 1)
        if likelihood - before < settled:
            break
        before = likelihood
    return model


def score_texts(docs: DataFrame, training: Column, text_col: str = "text", max_words: int = 1_000_000,
                max_symbols: int = 65_000, states: int = 8) -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``training`` holds.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies alone) and
    ``score`` (the hidden Markov model). All rows stay; a missing or empty text
    is its end alone; input columns of the added names are replaced. With no
    training rows every token is unseen.

    Counts of up to ``max_words`` frequent words are broadcast; the others are
    joined to the texts that use them.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    docs = docs.withColumn("_training", F.coalesce(training, F.lit(False))).drop(*added)
    counts = stored_once(count_words(docs.where("_training"), text_col), "word-counts")
    vocabulary = build_vocabulary(counts, max_words, max_symbols)
    encoded = stored_once(encode(docs, vocabulary, text_col), "symbols")
    shared = docs.sparkSession.sparkContext.broadcast(train(encoded.where("_training"), vocabulary.frequencies(), states))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("_symbols")
            sequences = _sequences(batch.column(place))
            found = [log_likelihoods(shared.value, group) for group in _portions(sequences, 4_000_000)]
            columns = [c for i, c in enumerate(batch.columns) if i != place]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(np.concatenate(found) / np.log(10) if found else np.empty(0))], names=scored_schema.names)

    columns = encoded.drop("_tail")
    scored_schema = StructType([f for f in columns.schema if f.name != "_symbols"] + StructType.fromDDL("_hmm double").fields)
    scored = columns.mapInArrow(forward, scored_schema)
    tail = (
        encoded.select("_row", F.explode("_tail").alias("token"))
        .join(counts.where(F.col("n") < vocabulary.least), "token")
        .groupBy("_row").agg(F.sum(F.log10(F.col("n") + 1)).alias("_tail_log"), F.count("*").alias("_tail_known"))
    )
    tail_log = F.coalesce("_tail_log", F.lit(0.0))
    return scored.join(tail, "_row", "left").select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "_training")],
        "n_tokens",
        (F.col("_known") + F.coalesce("_tail_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("_log") + tail_log - F.col("n_tokens") * float(np.log10(vocabulary.total + vocabulary.distinct + 1))).alias("base_score"),
        (F.col("_hmm") + F.col("_rare_log") + tail_log - F.col("_rare") * float(np.log10(vocabulary.rare_mass))).alias("score"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document in ``documents``; one in seven is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    return score_texts(docs, ~F.col("held_out"))
