"""Find licence notices in documents, paragraph by paragraph.

A multinomial logistic regression over sparse word n-grams names the licence
family of each paragraph or ``unknown``. Its confidence bar is calibrated on
notice-like paragraphs it has not seen, and every finding is confirmed against
the family's notice templates. Scanning is a projection of built-in functions
and Spark ML transformers over the exploded paragraphs; only findings are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import AtomicType

from siteatlas.llm.columns import let
from siteatlas.llm.license_notices import OTHER, TEMPLATES
from siteatlas.sources.tables import read_table

UNKNOWN = "unknown"


def ngrams(text: Column) -> Column:
    """Distinct single words and word pairs of a paragraph, lower-cased, numbers without their value."""
    tokens = F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[0-9]+", "0"), r"[^\p{L}0]+"), "")
    return let(tokens, lambda w: F.array_distinct(F.concat(
        w, F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))),
                       lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1))))))


@dataclass
class LicenseModel:
    """The fitted classifier, its families in class order and the confidence a finding needs."""

    pipeline: PipelineModel
    families: list[str]
    threshold: float
    vocabulary: list[str]


def _scored(rows: DataFrame, pipeline: PipelineModel) -> DataFrame:
    return pipeline.transform(rows).withColumn("_p", vector_to_array("_probability"))


def train(spark: SparkSession, templates=TEMPLATES, other=OTHER) -> LicenseModel:
    """Fit and calibrate the classifier on the notice templates.

    Every third paragraph of ``other`` is held out of the fit; a finding must be
    more confident than the classifier is on any of those, and at least 0.5.
    """
    families = [UNKNOWN, *templates]
    fit = [(t, float(k)) for k, f in enumerate(families[1:], 1) for t in templates[f]]
    fit += [(t, 0.0) for i, t in enumerate(other) if i % 3]
    schema = "text string, label double"
    with_grams = lambda rows: spark.createDataFrame(rows, schema).coalesce(1).withColumn("_grams", ngrams(F.col("text")))
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="_grams", outputCol="_features", binary=True),
        LogisticRegression(featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw",
                           predictionCol="_class", family="multinomial", regParam=0.003, maxIter=60),
    ]).fit(with_grams(fit))
    held_out = _scored(with_grams([(t, 0.0) for i, t in enumerate(other) if i % 3 == 0]), pipeline)
    worst = held_out.agg(F.max(F.array_max(F.slice("_p", 2, len(families))))).first()[0]
    return LicenseModel(pipeline, families, max(0.5, worst or 0.0), pipeline.stages[0].vocabulary)


def _template_similarity(spark: SparkSession, templates=TEMPLATES) -> DataFrame:
    """Each family with the n-grams of its templates."""
    rows = spark.createDataFrame([(f, t) for f, ts in templates.items() for t in ts], "family string, template string")
    return rows.groupBy("family").agg(F.collect_list(ngrams(F.col("template"))).alias("_templates"))


def _paragraphs(text: Column) -> Column:
    """Every line with a letter or digit, and each run of several such lines as one paragraph.

    ``first`` is the line that the run begins with, ``no`` the line itself.
    """
    def runs(lines: Column) -> Column:
        spoken = lambda i: F.coalesce(F.get(lines, i).rlike(r"[\p{L}0-9]"), F.lit(False))
        places = F.sequence(F.lit(0), F.size(lines) - 1)
        starts = F.filter(places, lambda i: spoken(i) & ~spoken(i - 1))
        ends = F.filter(places, lambda i: spoken(i) & ~spoken(i + 1))
        return F.flatten(F.transform(F.arrays_zip(starts.alias("first"), ends.alias("last")), lambda run: let(
            F.slice(lines, run["first"] + 1, run["last"] - run["first"] + 1), lambda own: parts(run["first"], own))))

    def parts(first: Column, own: Column) -> Column:
        part = lambda no, wrapped, text: F.struct(
            first.alias("first"), no.alias("no"), F.lit(wrapped).alias("wrapped"), text.alias("text"))
        whole = F.array(part(first, True, F.array_join(own, "\n")))
        return F.concat(F.transform(own, lambda line, i: part(first + i, False, line)),
                        F.slice(whole, F.lit(1), F.least(F.size(own) - 1, F.lit(1))))

    return let(F.split(text, "\n"), runs)


def _version(text: Column, wrapped: Column) -> Column:
    """The version a notice names; in several lines a year or a clause number may come first."""
    number = r"([0-9]+(?:\.[0-9]+)*)"
    find = lambda pattern: F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
    named = F.coalesce(find(r"(?i)\bv(?:ersion|\.)?\s*" + number), find(r"(?<![0-9.])([0-9]{1,2}(?:\.[0-9]+)*)(?![0-9])"))
    return F.when(wrapped, named).otherwise(find(number))


def scan(docs: DataFrame, model: LicenseModel, text_col: str = "text", min_similarity: float = 0.6) -> DataFrame:
    """One row for every licence notice found, with the document's other columns.

    Adds ``paragraph_no`` (from 0), ``paragraph``, ``family``, ``version`` (NULL
    if none is named), ``confidence`` and ``similarity`` (share of a template's
    n-grams that the paragraph holds, for the closest template). Paragraphs are
    the lines of the text, and for notices wrapped over several lines the lines
    between two blank ones together, numbered by the first and reported unless
    one of them is a notice of the same family by itself. Missing or empty texts
    have none; repeated rows are reported for each row; input columns of the added
    names are replaced.
    """
    added = ("paragraph_no", "paragraph", "family", "version", "confidence", "similarity")
    kept = [c for c in docs.columns if c not in added]
    others = [F.col(f"`{c}`") for c in kept if c != text_col]
    # Equal rows have equal findings, so their values can stand for the row.
    values = [F.col(f"`{f.name}`") for f in docs.schema if f.name in kept and isinstance(f.dataType, AtomicType)]
    lines = docs.select(*others, F.xxhash64(*values).alias("_doc"), F.explode(_paragraphs(F.col(text_col))).alias("_part")).select(
        *others, "_doc", F.col("_part.first").alias("_first"), F.col("_part.wrapped").alias("_wrapped"),
        F.col("_part.no").alias("paragraph_no"), F.col("_part.text").alias("paragraph"))
    scored = _scored(lines.withColumn("_grams", ngrams(F.col("paragraph"))), model.pipeline)
    names = F.array(*[F.lit(f) for f in model.families])
    found = (
        scored.withColumn("confidence", F.array_max("_p"))
        .withColumn("family", F.get(names, F.array_position("_p", F.col("confidence")).cast("int") - 1))
        .where((F.col("family") != UNKNOWN) & (F.col("confidence") >= model.threshold))
    )
    held = lambda t: F.size(F.array_intersect(t, F.col("_grams"))) / F.size(t)
    same = Window.partitionBy("_doc", "_first", "family")
    return (
        found.join(F.broadcast(_template_similarity(docs.sparkSession)), "family")
        .withColumn("similarity", F.array_max(F.transform("_templates", held)))
        .where(F.col("similarity") >= min_similarity)
        .withColumn("_by_line", F.max(~F.col("_wrapped")).over(same))
        .where(~F.col("_wrapped") | ~F.col("_by_line"))
        .withColumn("version", _version(F.col("paragraph"), F.col("_wrapped")))
        .select(*others, *added)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the texts of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan(docs, train(spark))
