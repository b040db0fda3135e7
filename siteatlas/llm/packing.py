"""Pack tokenised documents into fixed-length training sequences.

Documents are concatenated and cut every ``length`` tokens. The first pass
tokenises each document once and stores its ids with a running offset inside
its partition; prefix sums over the partitions' token totals turn that into a
global offset. The second pass cuts each document at the sequence borders on
its own: no shuffle, and no partition waits for another.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from siteatlas.llm.text_arrays import release_memory
from siteatlas.session import stored_once
from siteatlas.sources.tables import read_table

# How byte-level vocabularies of this kind split a text before merging: contractions, words, numbers, signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def token_bytes(tokenizer: Tokenizer) -> dict[bytes, int]:
    """The vocabulary by the bytes each token stands for.

    Byte-level vocabularies spell printable bytes as themselves and the others,
    in order, as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    spelled = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return {bytes(spelled[c] for c in token): i for token, i in vocabulary.items()}


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    Texts are merged by vocabulary rank, which equals the merge order in
    byte-level vocabularies of this kind and is several times as fast.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merger = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=token_bytes(self.tokenizer), special_tokens={})
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):  # the vocabulary's own tokens are found before merging
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.merger.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)


def tokenise(docs: DataFrame, tokenizer_json: str, end_id: int, text_col: str = "text") -> DataFrame:
    """Replace the text by its ids, and place each document inside its partition.

    Adds ``_ids`` (little-endian unsigned 32-bit numbers, zstd-compressed),
    ``_part``, ``_place`` (tokens before the document in its partition) and
    ``doc_tokens``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kept = [f for f in docs.drop("_ids", "_part", "_place", "doc_tokens").schema if f.name != text_col]
    schema = StructType(kept + StructType.fromDDL("_ids binary, _part int, _place long, doc_tokens long").fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place, part = Encoder(shared.value), 0, TaskContext.get().partitionId()
        packer = zstandard.ZstdCompressor(level=1)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, places, counts = [], [], []
            for text in batch.column(batch.schema.get_field_index(text_col)):
                own = encoder.encode(text.as_py() or "") + end
                ids.append(packer.compress(own))
                places.append(place)
                counts.append(len(own) // 4)
                place += counts[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
                + [pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()),
                   pa.array(places, pa.int64()), pa.array(counts, pa.int64())],
                names=[f.name for f in kept] + ["_ids", "_part", "_place", "doc_tokens"])
        del encoder
        release_memory()

    return docs.mapInArrow(encode, schema)


def pack(docs: DataFrame, tokenizer_json: str, end_id: int = 1, length: int = 2048, text_col: str = "text") -> DataFrame:
    """Pieces of documents, placed in sequences of ``length`` tokens.

    One row for each piece, with the document's columns except its text and
    ``start`` (the document's tokens before it), ``length``, ``ids`` (its
    token ids as little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in
    the sequence). Each document ends with ``end_id``; a missing or empty text
    is that one token. Every sequence but the last is full. Input columns with
    the names of added ones are dropped.
    """
    spark = docs.sparkSession
    ddl = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    added = [f.name for f in StructType.fromDDL(ddl)]
    kept = [c for c in docs.columns if c not in added or c == text_col]
    stored = stored_once(tokenise(docs.select(*[F.col(f"`{c}`") for c in kept]), tokenizer_json, end_id, text_col), "tokens")
    # One row for each partition: as many as there were tasks.
    totals = sorted(stored.groupBy("_part").agg(F.sum("doc_tokens")).collect())
    before = np.concatenate([[0], np.cumsum([t for _, t in totals])]).tolist()
    bases = spark.sparkContext.broadcast({part: base for (part, _), base in zip(totals, before)})
    names = [c for c in kept if c != text_col]
    schema = StructType([stored.schema[c] for c in names] + StructType.fromDDL(ddl).fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows, pieces = [], {name: [] for name in added}
            get = lambda name: batch.column(batch.schema.get_field_index(name)).to_pylist()
            for row, (packed, part, place, total) in enumerate(zip(get("_ids"), get("_part"), get("_place"), get("doc_tokens"))):
                ids, begin = unpacker.decompress(packed), bases.value[part] + place
                borders = [begin, *range((begin // length + 1) * length, begin + total, length), begin + total]
                for a, b in zip(borders, borders[1:]):
                    rows.append(row)
                    for name, value in zip(added, (a - begin, b - a, ids[4 * (a - begin):4 * (b - begin)], total, a // length, a % length)):
                        pieces[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(c)).take(pa.array(rows, pa.int64())) for c in names]
                + [pa.array(pieces[c], pa.binary() if c == "ids" else pa.int64()) for c in added],
                names=[*names, *added])

    return stored.mapInArrow(cut, schema)


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, read once by the session's own process and sent to the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All of ``documents`` as pieces of 2048-token sequences, with a checksum of each piece's ids.

    ``tokenizer_path`` defaults to the byte-level vocabulary in ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack(docs, read_tokenizer(tokenizer_path)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
