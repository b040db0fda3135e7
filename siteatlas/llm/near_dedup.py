"""Group near-duplicate documents by HyperMinHash and exact confirmation.

A document is the set of its five-word shingles. Its sketch has one register
per hash function, holding the leading-zero count and the first mantissa bits
of the smallest hash. Documents with an equal band of registers share a bucket. Most
groups are joined up by comparing the members of a bucket with a few chosen
ones; then every pair of a bucket that is still in different groups is compared,
block by block. A Jaccard estimate corrected for chance collisions of the
compressed registers drops hopeless pairs, and the rest are confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from siteatlas.llm.components import connected_components
from siteatlas.llm.stored_texts import PACKED, ROW, store_texts, unpack, with_texts
from siteatlas.llm.text_arrays import blocks, mix, release_memory, shingles, words
from siteatlas.session import stored_once
from siteatlas.sources.tables import read_table

REGISTERS = 128
BAND = 4  # registers in a band: at similarity 0.75 all 32 bands differ for one pair in 200,000
MANTISSA = 10
_FACTORS = np.random.default_rng(7).integers(1, 1 << 62, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(shingle_set: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty set of 64-bit hashes."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingle_set), 2048):
        np.minimum(smallest, (shingle_set[at:at + 2048, None] * _FACTORS).min(axis=0), out=smallest)
    fraction, exponent = np.frexp(smallest.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint16)
    mantissa = ((fraction - 0.5) * (2 << MANTISSA)).astype(np.uint16) & np.uint16((1 << MANTISSA) - 1)
    return (zeros << np.uint16(MANTISSA)) | mantissa


def estimate_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray | int, size_b: int) -> np.ndarray:
    """Similarity of two sets from their registers; ``a`` may hold a row for each of many sets.

    Compressed registers of different minima agree by chance about
    0.72 / 2^MANTISSA * n*m / (n+m)^2 of the time; that share is taken out.
    """
    chance = 0.7213 / (1 << MANTISSA) * size_a * size_b / (size_a + size_b) ** 2
    return (np.mean(a == b, axis=-1) - chance) / (1 - chance)


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray | int, size_b: int, percent: int) -> np.ndarray:
    """Whether sizes and registers leave two sets a chance to be ``percent`` alike."""
    sizes = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)
    # Five standard errors below the bar.
    return sizes & (estimate_jaccard(a, b, size_a, size_b) >= percent / 100 - 0.2)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text."""
    for block in blocks(texts, 1 << 18):  # small blocks keep the arrays of a task small
        w = words(block)
        for a, b in zip(w.offsets, w.offsets[1:]):
            yield shingles(w.hashes[a:b], size)


def _describe(size: int):
    def columns(texts: pa.Array) -> list[pa.Array]:
        keys, counts, registers = [], [], []
        for own in shingle_sets(texts, size):
            # Two order-free sums over the set name it; equal sets are one node of the graph.
            keys.append(np.array([own.sum(), mix(own).sum()], np.uint64).tobytes())
            counts.append(len(own))
            registers.append(sketch(own).tobytes() if len(own) else b"")
        return [pa.array(keys, pa.binary()), pa.array(counts, pa.int64()), pa.array(registers, pa.binary())]

    return columns


def _small(rows: DataFrame, max_broadcast: int = 1_000_000) -> DataFrame:
    """A stored table, marked for broadcast up to a checked length."""
    return F.broadcast(rows) if rows.count() <= max_broadcast else rows


def _both_sides(pairs: DataFrame, stored: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` of both documents to each pair, with ``a`` and ``b`` before their names.

    Both sides meet under the key of their pair, so a document in many pairs loads
    no single task.
    """
    pairs = _small(pairs)
    a, b = (stored.select(F.col(ROW).alias(s), *[F.col(c).alias(s + c) for c in columns]).join(pairs, s) for s in "ab")
    return a.join(b.drop("a_group", "b_group"), ["a", "b"])


def likely(pairs: DataFrame, stored: DataFrame, percent: int) -> DataFrame:
    """The pairs that sizes and sketches leave a chance, before any text is moved."""
    names = pairs.columns

    def close(row: dict) -> bool:
        registers = [np.frombuffer(row[s + "_registers"], np.uint16) for s in "ab"]
        return bool(plausible(*registers, row["a_n"], row["b_n"], percent))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([close(row) for row in batch.to_pylist()], pa.bool_())).select(names)

    return _both_sides(pairs, stored, "_n", "_registers").mapInArrow(check, pairs.schema)


def confirm(pairs: DataFrame, stored: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the groups of the pairs whose full shingle sets are at least ``percent`` alike."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at in range(0, len(batch), 256):
                for row in batch.slice(at, 256).to_pylist():
                    a, b = (next(shingle_sets(unpack([row[s + PACKED]]), size)) for s in "ab")
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    if 100 * common >= percent * (len(a) + len(b) - common):
                        found.append((row["a_group"], row["b_group"]))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])
        release_memory()

    return _both_sides(pairs, stored, PACKED).mapInArrow(check, "a long, b long")


def _entries(sets: DataFrame, bands: int = REGISTERS // BAND) -> DataFrame:
    """One row for each node and ``band``; ``bucket`` names the band and its registers."""
    bucket = lambda i: F.xxhash64(i, F.col("_registers").substr(i * 2 * BAND + 1, F.lit(2 * BAND)))
    slots = F.sequence(F.lit(0), F.lit(bands - 1))
    return sets.select("*", F.posexplode(F.transform(slots, bucket)).alias("band", "bucket")).drop("_registers")


def _with_rank(sets: DataFrame, bands: int = 16) -> DataFrame:
    """Add ``rank``, lowest for the node that meets most others over some bands; no two nodes tie.

    Copies with changes of their own share most with the text they come from,
    so the node with the most company is the one that links a group. One number
    holds both the company, in steps of a thousandth, and a hash that breaks ties.
    """
    entries = _entries(sets.select("node", "_registers"), bands)
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    company = entries.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("company"))
    steps = F.round(F.log("company") * 1000).cast("long")
    rank = F.shiftrightunsigned(F.xxhash64("node"), 16) - F.shiftleft(steps, 48)
    return sets.join(company.select("node", rank.alias("rank")), "node")


def _candidates(sets: DataFrame, turn: int, first_bands: int = 3, members: int = 4) -> DataFrame:
    """Pairs (``a`` > ``b``) of nodes of different groups that share a band of registers, with their groups.

    The first turn compares all nodes of a bucket with its lowest-ranked one.
    The second takes up to ``members`` nodes of each group in a bucket and compares
    them with as many nodes of the whole bucket.
    """
    entries = _entries(sets, REGISTERS // BAND if turn else first_bands)
    parts = members if turn else 1
    entries = entries.withColumn("part", F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(parts)))
    if turn:
        entries = entries.groupBy("bucket", "group", "part").agg(
            F.min_by("node", "rank").alias("node"), F.min("rank").alias("rank"))
    lowest = lambda column, part: F.min_by(column, F.when(F.col("part") == part, F.col("rank")))
    centers = entries.groupBy("bucket").agg(
        F.min("group").alias("low"), F.max("group").alias("high"),
        F.array(*[F.struct(lowest("node", p).alias("node"), lowest("group", p).alias("group")) for p in range(parts)]).alias("centers"),
    ).where("low < high")
    own = F.struct("node", "group")
    met = entries.join(centers, "bucket").select(own.alias("own"), F.explode("centers").alias("center"))
    pairs = met.where("own.group != center.group").select(
        F.greatest("own", "center").alias("a"), F.least("own", "center").alias("b"))
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"),
                        F.col("a.group").alias("a_group"), F.col("b.group").alias("b_group")).distinct()


def _in_blocks(sets: DataFrame, most_nodes: int, most_shingles: int = 2_000_000) -> DataFrame:
    """The nodes of every bucket that holds several groups, dealt into blocks that cover all its pairs.

    A bucket is cut into parts by its length and its shingles. Each two parts, and
    each part with itself, are a block (``low``, ``high``), so no task gets a whole
    crowded bucket. Registers join last: most buckets hold one group and are gone by then.
    """
    entries = _entries(sets)
    parts = F.ceil(F.greatest(F.count("*") / most_nodes, F.sum("_n") / most_shingles)).cast("int")
    mixed = entries.groupBy("bucket").agg(
        F.min("group").alias("first"), F.max("group").alias("last"), parts.alias("parts"),
    ).where("first < last").select("bucket", "parts")
    dealt = entries.join(mixed, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = stored_once(dealt.select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                                     "band", "part", "node", "group", "_n"), "blocks")
    return sets.select("node", "_registers").join(_small(dealt), "node")


def _open_pairs(block: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of a block, each with the later rows of other groups that it may be alike with.

    A pair that shares several bands is open in the first of them only, and a
    pair within one part only in the block of that part.
    """
    group, n, part = (block[c].to_numpy() for c in ("group", "_n", "part"))
    registers = np.frombuffer(b"".join(block["_registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    earlier = registers[:, :BAND * block["band"][0].as_py()].reshape(len(block), -1, BAND)
    across = block["low"][0] != block["high"][0]
    for i in range(len(block) - 1):
        others = i + 1 + np.flatnonzero((group[i + 1:] != group[i]) & ((part[i + 1:] != part[i]) | (not across)))
        others = others[plausible(registers[others], registers[i], n[others], n[i], percent)]
        others = others[~(earlier[others] == earlier[i]).all(axis=2).any(axis=1)]
        if len(others):
            yield i, others


def remaining_links(sets: DataFrame, stored: DataFrame, size: int, percent: int, most_nodes: int = 1024) -> DataFrame:
    """Links (``a``, ``b``) between groups from all pairs of nodes that share a bucket.

    Pairs are made and compared inside the tasks. Texts move only for nodes that
    have a plausible partner in their block.
    """
    def with_partner(block: pa.Table) -> pa.Table:
        chosen = np.zeros(len(block), bool)
        for i, others in _open_pairs(block, percent):
            chosen[i] = chosen[others] = True
        return block.filter(pa.array(chosen))

    def compare(block: pa.Table) -> pa.Table:
        own = list(shingle_sets(unpack(block[PACKED].to_pylist()), size))
        places = np.unique(np.concatenate(own), return_inverse=True)[1]
        own = np.split(places, np.cumsum([len(s) for s in own])[:-1])
        group, n, held, found = block["group"].to_numpy(), block["_n"].to_numpy(), np.zeros(len(places), bool), set()
        for i, others in _open_pairs(block, percent):
            held[own[i]] = True
            common = np.array([np.count_nonzero(held[own[j]]) for j in others])
            held[own[i]] = False
            alike = others[100 * common >= percent * (n[i] + n[others] - common)]
            found.update((int(group[i]), int(g)) for g in group[alike])
        return pa.table({s: pa.array([p[k] for p in found], pa.int64()) for k, s in enumerate("ab")})

    key = ["bucket", "low", "high"]
    blocks = _in_blocks(sets, most_nodes)
    hopeful = stored_once(blocks.groupBy(key).applyInArrow(with_partner, blocks.schema), "hopeful")
    texts = stored.select(F.col(ROW).alias("node"), PACKED)
    return texts.join(_small(hopeful), "node").groupBy(key).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 75) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to.

    Adds ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept`` (true for one row of each group: the one with the smallest id).
    Texts without words are linked with nothing. Rows without an id come last
    in that order; among repeated ids one row is kept. All rows stay; input
    columns of the added names are replaced.

    The first round looks at a few bands only and joins up large groups. The
    second looks at all bands, where a group sends a few members to each bucket
    instead of all. What is left apart is then compared in full.
    """
    docs = docs.drop("n_shingles", "component_id", "kept")
    stored = store_texts(docs, text_col, "sketches", "_set binary, _n long, _registers binary", _describe(size))
    # One node for each distinct set: exact copies take no part in the search.
    sets = stored_once(stored.where("_n > 0").groupBy("_set", "_n", "_registers").agg(F.min(ROW).alias("node")), "sets")
    sets = stored_once(_with_rank(sets), "sets")
    groups = sets.select("node", F.col("node").alias("group"))
    for turn in range(3):
        grouped = sets.drop("_set").join(groups, "node")
        if turn < 2:
            pairs = stored_once(_candidates(grouped, turn), "pairs")
            links = confirm(stored_once(likely(pairs, stored, percent), "likely"), stored, size, percent)
        else:
            links = remaining_links(grouped, stored, size, percent)
        joined = connected_components(stored_once(links, "links")).withColumnRenamed("node", "group")
        groups = stored_once(groups.join(joined, "group", "left").select(
            "node", F.coalesce("component", "group").alias("group")), "groups")

    members = sets.join(groups, "node").select("_set", F.col("group").alias("_group"))
    placed = stored.select(F.col(id_col).alias("id"), ROW, "_set", "_n").join(members, "_set", "left").select(
        ROW, "_n", F.struct(F.isnull("id").alias("missing"), "id", F.col(ROW).alias("row")).alias("place"),
        F.coalesce("_group", F.col(ROW)).alias("_group"))
    heads = placed.groupBy("_group").agg(F.min("place").alias("head"))
    verdicts = placed.join(heads, "_group").select(
        ROW, F.col("head.id").alias("component_id"), (F.col(ROW) == F.col("head.row")).alias("kept"))
    out = stored.withColumnRenamed("_n", "n_shingles").join(verdicts, ROW)
    return with_texts(out, text_col).select(*[F.col(f"`{c}`") for c in docs.columns], "n_shingles", "component_id", "kept")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document in ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")
