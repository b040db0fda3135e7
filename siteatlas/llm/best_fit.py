"""Pack whole documents into as few fixed-length sequences as possible.

Only documents longer than a sequence are cut. Pieces are dealt at random into
groups of bounded size, and each group packs its own by best fit, largest piece
first. Sequences that come out nearly full are final. The others go on as single
items: neighbouring groups are merged like a tree, and each merged group fits
its leftover sequences into one another by the same rule.

Best fit leaves a group at most one sequence that is half empty or more, and
only such a one can join another. So a group passes on that one and a bounded
number of its emptiest others, and no task ever sees more than that.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from siteatlas.llm.packing import read_tokenizer, token_bytes
from siteatlas.session import stored_once
from siteatlas.sources.tables import read_table

# What vocabularies of this kind take for a word besides runs of letters: contractions, single digits, runs of signs.
SIGNS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACE = re.compile(r"[\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")  # white space but for the blank
MARK = regex.compile(r"\p{M}")
# Pieces packed by one group, groups merged at a time, and the partly filled sequences that a group passes on.
GROUP_PIECES = 8192
FAN_IN = 16
PASSED_ON = 64


class WordEncoder:
    """Token ids of texts in a lower-case vocabulary whose tokens tell whether they end a word.

    Words are merged by vocabulary rank, which equals the merge order in
    vocabularies of this kind and is several times as fast. A blank stands for
    the end of a word, as words hold none.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        ranks = {t[:-4] + b" " if t.endswith(b"</w>") else t: i for t, i in token_bytes(self.tokenizer).items()}
        self.merger = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if any(token in text for token in self.added):  # the vocabulary's own tokens are found before merging
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            if MARK.search(text):  # the order of combining marks depends on the tokenizer's own Unicode version
                text = self.tokenizer.normalizer.normalize_str(text)
            else:
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            ids = self.merger.encode_ordinary(SIGNS.sub(r" \g<0> ", SPACE.sub(" ", text)) + " ")
        return np.array(ids, "<u4").tobytes()


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 0, length: int = 2048, text_col: str = "text") -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut every ``length`` tokens.

    One row for each piece: the document's columns except its text, inside
    ``doc``, then ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers). A
    missing or empty text is its end alone.
    """
    added = StructType.fromDDL("piece int, start long, length long, ids binary")
    kept = [c for c in docs.columns if c != text_col and c not in (*added.names, "sequence_id", "offset")]
    # The input's columns travel inside one, where their names cannot clash with any other.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), F.col(f"`{text_col}`").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(shared.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            row, piece, start, size, ids = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                own = encoder.encode(text.as_py() or "") + end
                for at in range(0, len(own) // 4, length):
                    ids.append(own[4 * at:4 * (at + length)])
                    row.append(i)
                    piece.append(at // length)
                    start.append(at)
                    size.append(len(ids[-1]) // 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(size, pa.int64()), pa.array(ids, pa.binary())], names=["doc", *added.names])

    return rows.mapInArrow(cut, StructType([rows.schema["doc"], *added.fields]))


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and how full each bin gets.

    The largest item goes first; each goes to the fullest bin that still has
    room, or to a new one.
    """
    bins, offsets, fills = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = own, capacity - room
        fills[own] = capacity - room + size
        if room > size:
            by_room[room - size].append(own)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(fills, np.int64)


def passed_on(fills: np.ndarray, full: int) -> np.ndarray:
    """Marks the bins that may still join others: the emptiest of those not nearly full."""
    mark = np.zeros(len(fills), bool)
    emptiest = np.argsort(fills, kind="stable")[:PASSED_ON + 1]
    mark[emptiest[fills[emptiest] < full]] = True
    return mark


def place(pieces: DataFrame, length: int = 2048, nearly_full: float = 0.99) -> DataFrame:
    """Give every row of ``pieces`` (with its tokens in ``length``) a ``sequence_id`` and an ``offset`` there.

    Sequences hold at most ``length`` tokens without gaps from 0 on; their
    numbers are unique but not consecutive. All other columns stay.
    """
    full = int(length * nearly_full)
    pieces = stored_once(pieces.select(F.struct("*").alias("item"), F.col("length").alias("size")), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(key: tuple[pa.Scalar], items: pa.Table) -> pa.Table:
        bins, offsets, fills = best_fit(items["size"].to_numpy(), length)
        own = bins + (key[0].as_py() << 32)
        return pa.table({
            "item": items["item"], "bin": own, "offset": offsets, "fill": fills[bins],
            "group": np.full(len(own), key[0].as_py()), "goes_on": passed_on(fills, full)[bins] & (offsets == 0)})

    schema = StructType([pieces.schema["item"], *StructType.fromDDL("bin long, offset long, fill long, group long, goes_on boolean")])
    packed = stored_once(dealt.groupBy("group").applyInArrow(pack, schema), "packed")
    moved = merge_groups(packed.where("goes_on").select("group", "fill", F.array(F.struct("bin", F.lit(0).cast("long").alias("shift")))
                                                        .alias("members")), groups, length, full)
    joined = packed.join(moved, "bin", "left")
    return joined.select("item.*", F.coalesce("sequence", "bin").alias("sequence_id"),
                         (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def merge_groups(bins: DataFrame, groups: int, length: int, full: int) -> DataFrame:
    """Fit partly filled sequences into one another, ``FAN_IN`` groups at a time, until one group is left.

    ``members`` lists the first sequences that an item is made of, with the
    offset of each. Returns ``bin``, ``sequence`` and ``shift`` for those that
    moved into another.
    """
    schema = "group long, fill long, members array<struct<bin: long, shift: long>>, goes_on boolean"
    settled = bins.withColumn("goes_on", F.lit(False)).limit(0)

    def merge(key: tuple[pa.Scalar], items: pa.Table) -> pa.Table:
        homes, shifts, fills = best_fit(items["fill"].to_numpy(), length)
        members: list[list[dict]] = [[] for _ in fills]
        for i in np.argsort(shifts, kind="stable").tolist():
            members[homes[i]] += [{"bin": m["bin"], "shift": m["shift"] + int(shifts[i])} for m in items["members"][i].as_py()]
        return pa.table(
            [pa.array(np.full(len(fills), key[0].as_py())), pa.array(fills),
             pa.array(members, pa.list_(pa.struct([("bin", pa.int64()), ("shift", pa.int64())]))), pa.array(passed_on(fills, full))],
            names=["group", "fill", "members", "goes_on"])

    while groups > 1:
        groups = -(-groups // FAN_IN)
        merged = bins.withColumn("group", F.floor(F.col("group") / FAN_IN)).groupBy("group").applyInArrow(merge, schema)
        merged = stored_once(merged, "merged")
        last = groups == 1
        settled = settled.unionByName(merged if last else merged.where("not goes_on"))
        bins = merged.where("goes_on").drop("goes_on")
    member = settled.where(F.size("members") > 1).select(F.col("members")[0]["bin"].alias("sequence"), F.inline("members"))
    return member.where("shift > 0")


def pack_best_fit(docs: DataFrame, tokenizer_json: str, end_id: int = 0, length: int = 2048, text_col: str = "text") -> DataFrame:
    """Pieces of documents with their ``ids``, placed in as few sequences of ``length`` tokens as best fit finds.

    See ``cut_documents`` and ``place`` for the columns. Input columns with the
    names of added ones are replaced; repeated rows are packed each on its own.
    """
    placed = place(cut_documents(docs, tokenizer_json, end_id, length, text_col), length)
    return placed.select("doc.*", *[c for c in placed.columns if c != "doc"])


def document_bins(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All of ``documents`` in 2048-token sequences with little padding, with a checksum of each piece's ids.

    ``tokenizer_path`` defaults to the lower-case word vocabulary in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = cut_documents(docs, read_tokenizer(path)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place(pieces).select("doc.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
