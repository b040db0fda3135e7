"""Keep a document table once, with numbered rows and compressed texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from siteatlas.llm.text_arrays import release_memory
from siteatlas.session import stored_once

ROW, PACKED = "_row", "_packed"


def store_texts(docs: DataFrame, text_col: str, purpose: str, extra: str = "",
                describe: Callable[[pa.Array], list[pa.Array]] | None = None) -> DataFrame:
    """Write ``docs`` once to the shared folder with its text compressed as ``_packed``.

    ``_row`` numbers the rows; as the table is stored, a rerun task sees the same
    numbers. ``describe`` may add the columns ``extra`` (a DDL string), computed
    from each batch of texts. Missing texts count as empty.
    """
    kept = [f for f in docs.schema if f.name != text_col]
    schema = StructType(kept + StructType.fromDDL(f"{ROW} long, {PACKED} binary" + (extra and ", " + extra)).fields)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, row = zstandard.ZstdCompressor(level=3), TaskContext.get().partitionId() << 36
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, len(whole), 1000)):
            texts = batch.column(batch.schema.get_field_index(text_col)).cast(pa.large_binary()).fill_null(b"")
            packed = pa.array([packer.compress(t.as_buffer()) for t in texts], pa.binary())
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            columns += [pa.array(range(row, row + len(texts)), pa.int64()), packed]
            row += len(texts)
            yield pa.RecordBatch.from_arrays(columns + (describe(texts) if describe else []), names=schema.names)
        release_memory()

    return stored_once(docs.mapInArrow(pack, schema), purpose)


def unpack(packed: list[bytes | None]) -> pa.Array:
    """The texts behind a ``_packed`` column, as UTF-8 bytes."""
    unpacker = zstandard.ZstdDecompressor()
    return pa.array([unpacker.decompress(p) for p in packed], pa.large_binary())


def with_texts(stored: DataFrame, text_col: str) -> DataFrame:
    """Turn ``_packed`` back into the text column."""
    def texts(packed: pa.Array) -> pa.Array:
        unpacker, parts = zstandard.ZstdDecompressor(), [pa.array([], pa.string())]
        for at in range(0, len(packed), 500):
            part = packed.slice(at, 500).to_pylist()
            parts.append(pa.array([unpacker.decompress(p).decode("utf-8", "replace") for p in part], pa.string()))
        return pa.concat_arrays(parts)

    return stored.withColumn(text_col, F.arrow_udf(texts, "string")(F.col(PACKED))).drop(PACKED)
