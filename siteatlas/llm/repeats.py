"""Remove passages that occur more than once in a corpus, byte by byte.

Every window of ``length`` bytes is keyed by its smallest anchor hash, so equal
windows meet under one key wherever they stand. Runs of windows with one key
travel together as a segment. Keys seen once are done; segments that are equal
as a whole repeat as a whole. Only where segments of one key differ are their
bytes compared: an enhanced suffix array over such a group is scanned with a
stack into its common-prefix intervals, and intervals whose occurrences differ
in the byte before them are the maximal repeats, with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from siteatlas.llm.stored_texts import PACKED, ROW, store_texts, unpack
from siteatlas.llm.text_arrays import Block, blocks, release_memory, substring_hashes
from siteatlas.session import stored_once
from siteatlas.sources.tables import read_table

ANCHOR = 64  # bytes hashed for a key
SPAN = "struct<start:long,end:long>"


def segments(block: Block, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, key and content hash of each segment in a block."""
    sums, total = block.prefix_hashes(False), len(block.data)
    if total < length:
        return tuple(np.empty(0, np.int64) for _ in range(3)) + tuple(np.empty(0, np.uint64) for _ in range(2))
    place = np.arange(total - anchor + 1)
    own = substring_hashes(sums, place, place + anchor)
    # Sliding minimum over the anchors of a window, by doubling.
    width, covered, low = length - anchor + 1, 1, own
    while covered < width:
        step = min(covered, width - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    text_end = np.repeat(block.offsets[1:], np.diff(block.offsets))[:len(low)]
    inside = np.arange(len(low)) + length <= text_end
    # A segment ends where the key changes, where the window leaves its anchor behind, and with the text.
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (own[:len(low) - 1] == low[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    stop = np.flatnonzero(np.r_[new[1:], True] | ~inside)
    last = stop[np.searchsorted(stop, first)]
    last -= ~inside[last]
    text = np.searchsorted(block.offsets, first, "right") - 1
    return text, first - block.offsets[text], last - first + 1, low[first], substring_hashes(sums, first, last + length)


def _segment_rows(stored: DataFrame, length: int, anchor: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for at in range(0, len(batch), 1024):
                for block in blocks(unpack(batch.column(1).slice(at, 1024).to_pylist()), 1 << 19):  # keeps a task's arrays small
                    text, start, count, key, content = segments(block, length, anchor)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (rows[at + block.first + text], start, count.astype(np.int32),
                                               key.view(np.int64), content.view(np.int64))],
                        names=["row", "start", "windows", "key", "content"])
        release_memory()

    return stored.select(ROW, PACKED).mapInArrow(cut, "row long, start long, windows int, key long, content long")


def maximal_repeats(texts: list[bytes], windows: list[int], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats of at least ``length`` bytes among the window starts of some texts.

    Yields the repeat's length and every occurrence as (text, offset). Text
    ``i`` takes part with its suffixes from 0 to ``windows[i] - 1``.
    """
    suffixes = sorted((text[o:], i, o) for i, text in enumerate(texts) for o in range(windows[i]))
    before = [texts[i][o - 1] if o else -1 - i for _, i, o in suffixes]

    def common(a: bytes, b: bytes) -> int:
        if a[:length] != b[:length]:
            return 0
        n = min(len(a), len(b))
        if a[:n] == b[:n]:
            return n
        differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
        return int(differ.argmax())

    # Stack of open intervals: (common prefix, first suffix, whether the bytes before them differ).
    stack: list[list] = []
    for i in range(1, len(suffixes) + 1):
        shared = common(suffixes[i - 1][0], suffixes[i][0]) if i < len(suffixes) else 0
        left, diverse = i - 1, False
        while stack and stack[-1][0] > shared:
            depth, left, varied = stack.pop()
            varied |= diverse
            diverse = varied
            if varied:
                yield depth, [suffix[1:] for suffix in suffixes[left:i]]
        if shared >= length:
            differs = before[i] != before[i - 1]
            if stack and stack[-1][0] == shared:
                stack[-1][2] |= diverse or differs
            else:
                stack.append([shared, left, diverse or differs])


def _compare(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated spans of the segments that occur once, from the suffix arrays of their groups."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(group: list[dict]) -> Iterator[tuple[int, int, int]]:
            # Nested repeats cover the same bytes many times over; only the bytes they cover together go on.
            covered = [set() for _ in group]
            for size, places in maximal_repeats([g["piece"] for g in group], [g["windows"] for g in group], length):
                for i, offset in places:
                    covered[i].add((offset, offset + size))
            for own, found in zip(group, covered):
                if own["copies"] == 1:
                    for start, end in merged([{"start": a, "end": b} for a, b in found]):
                        yield own["row"], own["start"] + start, own["start"] + end

        def batch_of(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], pa.int64()) for i in range(3)], names=["row", "start", "end"])

        group: list[dict] = []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if group and group[0]["key"] != row["key"]:
                    found += spans(group)
                    group = []
                group.append(row)
            yield batch_of(found)
        yield batch_of(list(spans(group)) if group else [])
        group.clear()
        release_memory()

    sorted_pieces = pieces.repartition("key").sortWithinPartitions("key")
    return sorted_pieces.mapInArrow(compare, "row long, start long, end long")


def _count_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated spans of the segments of very large groups, by counting equal windows across tasks."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = next(blocks(pa.array([row["piece"]], pa.large_binary())))
                offset = np.arange(row["windows"])
                hashes = substring_hashes(block.prefix_hashes(False), offset, offset + length)
                same = lambda value: pa.array([value] * len(offset), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [same(row["key"]), pa.array(hashes.view(np.int64)), same(row["row"]), pa.array(offset + row["start"]),
                     same(row["copies"])], names=["key", "window", "row", "start", "copies"])

    windows = pieces.mapInArrow(cut, "key long, window long, row long, start long, copies long")
    repeated = windows.groupBy("key", "window").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    return windows.where("copies = 1").join(repeated, ["key", "window"]).selectExpr("row", "start", f"start + {length} AS end")


def repeated_spans(stored: DataFrame, length: int = 200, anchor: int = ANCHOR, large_group: int = 1000) -> DataFrame:
    """Byte spans (``row``, ``start``, ``end``; they may overlap) covered by repeats of ``length`` bytes.

    Groups of over ``large_group`` differing segments under one key are too much
    for one suffix array; their windows are counted across tasks instead, which
    finds the same bytes.
    """
    found = _segment_rows(stored, length, anchor)
    keys = found.groupBy("key").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ")).where("n > 1").drop("n")
    shared = stored_once(found.join(keys, "key"), "segments")
    whole = lambda df: df.selectExpr("row", "start", f"start + windows + {length - 1} AS end")

    contents = stored_once(
        shared.where("differ").groupBy("key", "content").agg(
            F.count("*").alias("copies"), F.min("row").alias("row"), F.min_by("start", "row").alias("start"),
            F.first("windows").alias("windows")), "contents")
    copied = shared.where("differ").join(contents.where("copies > 1").select("key", "content"), ["key", "content"])
    sizes = contents.groupBy("key").agg(F.count("*").alias("members"))

    def slice_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, text = None, b""
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part, pieces = batch.slice(at, 1024), []
                for row, packed, start, count in zip(*[part.column(i) for i in range(4)]):
                    if row.as_py() != last:
                        last, text = row.as_py(), unpack([packed.as_py()])[0].as_py()
                    pieces.append(text[start.as_py():start.as_py() + count.as_py() + length - 1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in (0, 2, 3, 4, 5, 6)] + [pa.array(pieces, pa.binary())],
                    names=["row", "start", "windows", "key", "copies", "members", "piece"])
        release_memory()

    pieces = stored_once(
        stored.select(F.col(ROW).alias("row"), PACKED).join(contents.join(sizes, "key"), "row")
        .select("row", PACKED, "start", "windows", "key", "copies", "members")
        .mapInArrow(slice_pieces, "row long, start long, windows int, key long, copies long, members long, piece binary"),
        "pieces")
    return (
        whole(shared.where("NOT differ")).union(whole(copied))
        .union(_compare(pieces.where(F.col("members") <= large_group), length))
        .union(_count_windows(pieces.where(F.col("members") > large_group), length))
    )


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = 200) -> DataFrame:
    """Take out every byte covered by a ``length``-byte string that also starts elsewhere in the corpus.

    Texts are judged as UTF-8 bytes and never across documents. Adds ``n_bytes``,
    ``removed`` (maximal spans of removed bytes), ``n_removed`` and ``kept_bytes``,
    and replaces the text by what is left, without characters that lost part of
    their bytes. All rows stay; a repeated row repeats its text. Missing and
    empty texts have no bytes. Input columns of the added names are replaced.
    """
    docs = docs.drop("n_bytes", "removed", "n_removed", "kept_bytes")
    stored = store_texts(docs, text_col, "texts")
    spans = repeated_spans(stored, length).groupBy(F.col("row").alias(ROW)).agg(
        F.collect_set(F.struct("start", "end")).alias("_spans"))
    joined = stored.join(spans, ROW, "left")
    names = [c for c in docs.columns if c != text_col]
    added = f"n_bytes long, n_removed long, removed array<{SPAN}>, kept_bytes binary"
    schema = StructType([docs.schema[c] for c in names] + StructType.fromDDL(added).fields).add(text_col, "string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part, sizes, removed, left = batch.slice(at, 1024), [], [], []
                for text, own in zip(unpack(part.column(len(names)).to_pylist()), part.column(len(names) + 1)):
                    text, runs = text.as_py(), merged(own.as_py() or [])
                    borders = [0, *[x for run in runs for x in run], len(text)]
                    sizes.append(len(text))
                    removed.append([{"start": a, "end": b} for a, b in runs])
                    left.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
                gone = [size - len(rest) for size, rest in zip(sizes, left)]
                readable = [rest.decode("utf-8", "ignore") for rest in left]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(names))]
                    + [pa.array(x, to_arrow_type(f.dataType)) for x, f in zip((sizes, gone, removed, left, readable), schema[len(names):])],
                    names=schema.names)
        release_memory()

    return joined.select(*[F.col(f"`{c}`") for c in names], PACKED, "_spans").mapInArrow(cut, schema)


def merged(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    runs: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [tuple(run) for run in runs]


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document in ``documents`` repeats elsewhere, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
