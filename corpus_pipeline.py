"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, passages
that repeat across the rest are cut out, documents holding test-set passages
go, and what is left is packed into fixed-length token sequences. Every stage
works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from siteatlas.llm import decontamination, near_dedup, packing, repeats, toxicity
from siteatlas.session import stored_once
from siteatlas.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity network, trained on ``labels``, does not reject."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"), ~toxicity.held_out())
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return near_dedup.near_duplicates(docs).where("kept").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur elsewhere; every document stays, maybe with an empty text."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents without a passage of a ``benchmark`` item."""
    marked = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return marked.where(F.size("hit_words") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents placed in 2048-token sequences."""
    return packing.pack(docs.select("doc_id", "text"), packing.read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is stored before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored_once(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
