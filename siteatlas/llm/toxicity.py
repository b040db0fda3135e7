"""Score documents for toxicity with a small recurrent network.

The network reads overlapping windows of words, so a few hostile words count as
much in a long text as in a short one, and a document scores as its worst
window. Labels belong to whole documents; which windows of a toxic document
carry the label is found while training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from siteatlas.llm.attention_gru import AttentionGru, Vocabulary
from siteatlas.llm.text_arrays import Block, blocks, release_memory, substring_hashes, words
from siteatlas.sources.tables import read_table

WINDOW, STEP = 32, 24
SLOTS = 1 << 17  # for hashed n-grams, and as many for words
# What one process holds at a time: windows in the network, and bytes of text cut into windows.
WINDOWS_AT_ONCE, BYTES_AT_ONCE = 4096, 1 << 19


@dataclass
class Windows:
    """Windows of a block of texts as indexes into the block's distinct words."""

    vocabulary: Vocabulary
    tokens: np.ndarray
    text: np.ndarray  # which text each window belongs to


def windows(block: Block) -> Windows:
    """All overlapping windows; a text of up to ``WINDOW`` words, even of none, has one."""
    found = words(block)
    _, first, index = np.unique(found.hashes, return_index=True, return_inverse=True)
    sums = block.prefix_hashes(True)
    start, end = found.start[first], found.end[first]
    grams, owner = [np.zeros(len(first), np.int32)], [np.arange(len(first))]  # every word has at least one slot
    for size in (3, 4, 5):
        count = np.maximum(end - start - size + 1, 0)
        word = np.repeat(np.arange(len(first)), count)
        at = start[word] + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        grams.append((substring_hashes(sums, at, at + size) % np.uint64(SLOTS - 1)).astype(np.int32) + 1)
        owner.append(word)
    order = np.argsort(np.concatenate(owner), kind="stable")
    sizes = np.bincount(np.concatenate(owner), minlength=len(first))
    vocabulary = Vocabulary(np.concatenate(grams)[order], np.r_[0, np.cumsum(sizes)], (found.hashes[first] % np.uint64(SLOTS)).astype(np.int64))

    length = np.diff(found.offsets)
    count = np.maximum(-(-(length - (WINDOW - STEP)) // STEP), 1)
    text = np.repeat(np.arange(len(length)), count)
    begin = found.offsets[text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    place = begin[:, None] + np.arange(WINDOW)
    padded = np.append(index, len(first))
    return Windows(vocabulary, padded[np.where(place < found.offsets[text + 1][:, None], place, len(index))], text)


@dataclass
class ToxicityModel:
    """The network, and the line that turns a document's highest logit into a calibrated one."""

    network: AttentionGru
    slope: float = 1.0
    shift: float = 0.0

    def worst_logits(self, found: Windows) -> np.ndarray:
        """Highest window logit of each text."""
        worst = np.full(found.text[-1] + 1, -np.inf)
        inputs = self.network.vectors(found.vocabulary)
        for at in range(0, len(found.text), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            np.maximum.at(worst, found.text[part], self.network.logits(inputs, found.tokens[part]))
        return worst

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = [self.worst_logits(windows(block)) for block in blocks(texts, BYTES_AT_ONCE)]
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate([*logits, np.empty(0)]) + self.shift, -500, 500)))


def fit_model(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Train on labelled texts (``toxic``: 0 or 1).

    Word and n-gram vectors start from how much more often toxic texts hold
    them. The windows that look worst carry a toxic text's label; clean texts
    give their worst windows and some others. After a first fit the network
    chooses these windows itself and learns again.
    """
    toxic, parts = np.asarray(toxic, np.float32), []
    for block in blocks(pa.array(texts, pa.string())):
        parts.append(windows(block))
        release_memory()
    total = [toxic.sum(), len(toxic) - toxic.sum()]
    seen = {kind: np.zeros((2, SLOTS)) for kind in ("gram", "word")}
    begin, jobs = 0, []
    for part in parts:
        count = part.text[-1] + 1
        labels = toxic[begin:begin + count]
        jobs.append((part, labels))
        begin += count
        for text in range(count):
            own = np.unique(part.tokens[np.searchsorted(part.text, text):np.searchsorted(part.text, text, "right")])
            own = own[own < len(part.vocabulary.own)]
            spans = [part.vocabulary.grams[part.vocabulary.offsets[i]:part.vocabulary.offsets[i + 1]] for i in own]
            side = 0 if labels[text] else 1
            seen["gram"][side, np.unique(np.concatenate([*spans, np.zeros(1, np.int64)]))] += 1
            seen["word"][side, np.unique(part.vocabulary.own[own])] += 1
    odds = {kind: (np.log((n[0] + 0.5) / (total[0] + 1)) - np.log((n[1] + 0.5) / (total[1] + 1))) * (n.sum(axis=0) > 2)
            for kind, n in seen.items()}
    model = ToxicityModel(AttentionGru(*[np.clip(odds[kind], -1, 4) * 0.2 for kind in ("gram", "word")]))

    def first_look(part: Windows) -> np.ndarray:
        worst = np.maximum.reduceat(odds["gram"][part.vocabulary.grams], part.vocabulary.offsets[:-1]) if len(part.vocabulary.own) else np.empty(0)
        return np.append(np.maximum(worst, odds["word"][part.vocabulary.own]), -9.0)[part.tokens].max(axis=1)

    def network_look(part: Windows) -> np.ndarray:
        inputs = model.network.vectors(part.vocabulary)
        return np.concatenate([
            model.network.logits(inputs, part.tokens[a:a + WINDOWS_AT_ONCE]) for a in range(0, len(part.text), WINDOWS_AT_ONCE)])

    rng = np.random.default_rng(1)
    for look, epochs in ((first_look, 4), (network_look, 4)):
        for turn in range(epochs):
            for part, labels in jobs:
                value = look(part)
                order = np.lexsort((-value, part.text))
                rank = np.arange(len(order)) - np.searchsorted(part.text, part.text[order])
                of = labels[part.text[order]]
                chosen = order[(rank < 2) | ((of == 0) & (rng.random(len(order)) < 0.1))]
                model.network.fit(part.vocabulary, part.tokens[chosen], labels[part.text[chosen]], 1, seed=turn)

    worst = np.concatenate([model.worst_logits(part) for part in parts])
    for _ in range(300):  # logistic regression on one number, regularised towards the raw logit
        error = 1 / (1 + np.exp(-(model.slope * worst + model.shift))) - toxic
        model.slope -= 0.05 * (float(np.mean(error * worst)) + 0.01 * (model.slope - 1))
        model.shift -= 0.2 * (float(np.mean(error)) + 0.01 * model.shift)
    return model


def train(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
          max_toxic: int = 1500, max_clean: int = 2500, max_chars: int = 100_000) -> ToxicityModel:
    """Fit the network on a bounded sample of labelled documents.

    ``labels`` holds ``id_col`` and ``toxic``; ``training`` is a condition on the
    id that says which of them may be learned from. At most ``max_toxic`` and
    ``max_clean`` documents of at most ``max_chars`` characters are taken, in
    the order of a hash of their id. Without labels every score is about 0.5.
    """
    marked = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull() & training).select(id_col, "toxic").distinct()
    pick = lambda rows, n: rows.orderBy(F.xxhash64(id_col), id_col).limit(n)
    sample = pick(marked.where("toxic = 1"), max_toxic).union(pick(marked.where("toxic = 0"), max_clean))
    texts = docs.where(F.length(text_col) <= max_chars).select(id_col, text_col)
    rows = sorted(texts.join(F.broadcast(sample), id_col).select(text_col, "toxic").collect())
    if not rows:
        return ToxicityModel(AttentionGru(np.zeros(SLOTS), np.zeros(SLOTS)), 0.0)
    model = fit_model([r[0] for r in rows], np.array([r[1] for r in rows]))
    del rows
    release_memory()  # this process lives on for the rest of the job
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from ``threshold`` on).

    Only the text is read. All rows stay; missing and empty texts are scored as
    a text without words; input columns of the added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "predicted")
    schema = StructType(docs.schema.fields + StructType.fromDDL("score double").fields)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(batch.schema.get_field_index(text_col)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=schema.names)
        release_memory()

    return docs.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(id_col: str = "doc_id") -> Column:
    """One document in four is never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document in ``documents``, learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels"), ~held_out())
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
