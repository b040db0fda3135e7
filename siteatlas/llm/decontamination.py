"""Find passages of test sets in documents.

Test items are normalised and cut into windows of consecutive words. One
Aho-Corasick automaton over all windows scans every normalised document once,
whatever the number of windows; matches are mapped back to character offsets
of the original text. The automaton is broadcast, so its input is split into
blocks of bounded size, each scanned in turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from siteatlas.session import ensure_checkpoint_dir
from siteatlas.sources.tables import read_table

# Letters, digits and everything beyond ASCII stay; any other byte becomes a blank.
_KEEP = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def normalise(text: str | None) -> bytes:
    """Lower-case A-Z and blank out ASCII punctuation; every byte keeps its offset."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_KEEP)


class WindowIndex:
    """Windows of the test items, and the automaton built from them where it is first used."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.owners: dict[bytes, set[str]] = {}
        for item_id, text in items:
            words = normalise(text).split()
            for i in range(max(1, len(words) - size + 1) if words else 0):
                self.owners.setdefault(b" ".join(words[i:i + size]), set()).add(item_id)
        self._automaton = None

    def __getstate__(self):
        return {"owners": self.owners, "_automaton": None}

    @property
    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for window, owners in self.owners.items():
                # Bytes as Latin-1 text: one character for each byte.
                self._automaton.add_word(f" {window.decode('latin-1')} ", (len(window), owners))
            self._automaton.make_automaton()
        return self._automaton

    def scan(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, the indexes of hit words, and the items found."""
        words = normalise(text).split()
        hits, found = [], set()
        if self.owners and words:
            line = f" {b' '.join(words).decode('latin-1')} "
            for end, (length, owners) in self.automaton.iter(line):
                hits.append((end - length, end))  # offsets of the window's first character and of the blank after it
                found |= owners
        if not hits:
            return len(words), np.empty(0, np.int64), found
        starts = np.cumsum([1] + [len(w) + 1 for w in words[:-1]])
        first, last = (np.searchsorted(starts, column) for column in np.array(hits).T)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, last, -1)
        return len(words), np.flatnonzero(np.cumsum(edges[:-1])), found


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character spans of runs of hit words in the original text."""
    if not len(hit):
        return []
    words = [m.span() for m in re.finditer(rb"[^ ]+", normalise(text))]
    raw = text.encode("utf-8", "surrogatepass")
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    position = lambda byte: len(raw[:byte].decode("utf-8", "surrogatepass"))
    return [{"start": position(words[r[0]][0]), "end": position(words[r[-1]][1])} for r in runs]


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_text_col: str = "text",
                  item_id_col: str = "item_id", size: int = 10, block_chars: int = 20_000_000) -> DataFrame:
    """Mark every document that holds a passage of a test item.

    A window is ``size`` consecutive words of an item; a shorter item is one
    window. Adds ``n_words``, ``hit_words`` (indexes of words inside a window's
    occurrence), ``hit_spans`` (their character spans) and ``hit_items`` (ids of
    the items as sorted strings); input columns of these names are replaced.
    Every row stays. Missing and empty texts have no words and no hits; items
    without words match nothing; items without an id are found but not listed.

    At most ``block_chars`` characters of items are held at once; with more,
    documents are scanned once for each block and kept in between in the
    checkpoint folder.
    """
    spark = docs.sparkSession
    texts = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).distinct()
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    marked = docs.withColumns({
        "n_words": F.lit(0).cast("long"),
        "hit_words": F.array().cast("array<int>"),
        "hit_spans": F.array().cast("array<struct<start:int,end:int>>"),
        "hit_items": F.array().cast("array<string>"),
    })
    schema = marked.schema
    for k in range(blocks):
        block = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        index = spark.sparkContext.broadcast(WindowIndex([(r.id, r.text) for r in block], size))

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = {name: i for i, name in enumerate(batch.schema.names)}
                counts, hit_words, spans, found = [], [], [], []
                for text, old, known in zip(batch.column(column[text_col]), batch.column(column["hit_words"]),
                                            batch.column(column["hit_items"])):
                    text = text.as_py() or ""
                    n, hit, ids = index.value.scan(text)
                    if len(old):
                        hit = np.union1d(hit, old.as_py())
                    counts.append(n)
                    hit_words.append(hit.tolist())
                    spans.append(_spans(text, hit))
                    found.append(sorted({i for i in ids if i is not None} | set(known.as_py())))
                new = {"n_words": counts, "hit_words": hit_words, "hit_spans": spans, "hit_items": found}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[f.name], f.type) if f.name in new else batch.column(i) for i, f in enumerate(batch.schema)],
                    schema=batch.schema)

        if k:
            ensure_checkpoint_dir(spark)
            marked = marked.checkpoint()
        marked = marked.mapInArrow(scan, schema)
    return marked


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document in ``documents`` comes from the items of ``benchmark``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
