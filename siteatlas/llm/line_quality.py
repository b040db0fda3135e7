"""Document quality by cleaning lines first.

Each line is judged: mostly symbols, shouting, one word over and over, many
words without a sentence end, a menu or site boilerplate. Failing lines are taken out, and a
document that loses more than ``max_loss`` of its text is rejected. Everything
is one projection of built-in functions: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from siteatlas.llm.columns import SPACES, let, words
from siteatlas.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
# Phrases that mark a line as site furniture rather than prose.
BOILERPLATE = (
    r"(?i)(accept (all )?cookies|cookie (policy|settings)|enable javascript|javascript is (disabled|required)"
    r"|all rights reserved|privacy policy|terms (of|and) (use|service|conditions)|lorem ipsum"
    r"|subscribe to our newsletter|skip to (main )?content|click here to|share on (facebook|twitter))"
)
# The end of a sentence or clause: Latin signs, then those of Chinese and Japanese, Hindi, Arabic, Urdu, Armenian,
# Amharic, Burmese and Khmer. Thai and Lao have no such signs, so their letters count.
SENTENCE_END = (
    r"[.!?:;\u2026][\"'\u201d\u2019\u00bb)\]]*(\s|$)|[\u3002\uff01\uff1f\uff1a\uff1b\u0964\u0965\u061f\u061b\u06d4\u0589\u1362\u104b\u17d4]"
    r"|[\p{IsThai}\p{IsLao}]"
)
# A line of up to four words.
SHORT = r"^\s*\S+(\s+\S+){0,3}\s*$"


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def line_passes(line: Column, max_symbols: float = 0.1, max_upper: float = 0.5, min_distinct: float = 0.3) -> Column:
    """Whether a line reads as prose.

    It fails with more than ``max_symbols`` symbols a word, with over
    ``max_upper`` of its characters upper-case (from 20 characters on), with
    under ``min_distinct`` distinct words a word (from 8 words on), or when it
    is short and holds a boilerplate phrase.
    """
    def judged(w: Column) -> Column:
        return (
            (_count(line, SYMBOLS) <= max_symbols * F.size(w))
            & ((F.length(line) < 20) | (_count(line, r"\p{Lu}") <= max_upper * F.length(line)))
            & ((F.size(w) < 8) | (F.size(F.array_distinct(w)) >= min_distinct * F.size(w)))
            & ~((F.size(w) < 25) & line.rlike(BOILERPLATE))
        )

    return let(words(line), judged)


def flowing_lines(lines: Column, min_words: int = 8) -> Column:
    """For each line, whether it reads as part of a text by its sentence ends and its neighbours.

    A line of up to four words without a sentence end fails in a run of three or
    more such lines, as in menus. One of ``min_words`` or more without a sentence
    end fails too, unless its sentence goes on from the line before or into the
    next. Lower case shows that; so does wrapping, where a neighbour is about as
    long and a sentence ends at most two lines away.
    """
    def judged(open_lines: Column) -> Column:
        def flows(is_open: Column, i: Column) -> Column:
            short = lambda d: F.coalesce(F.get(open_lines, i + d) & F.get(lines, i + d).rlike(SHORT), F.lit(False))
            menu = short(0) & ((short(-2) & short(-1)) | (short(-1) & short(1)) | (short(1) & short(2)))
            goes_on = lambda d: F.coalesce(F.get(lines, i + d).rlike(r"^\s*\p{Ll}"), F.lit(False))
            length = lambda d: F.length(F.get(lines, i + d))
            as_long = lambda d: F.coalesce(4 * F.least(length(0), length(d)) >= 3 * F.greatest(length(0), length(d)), F.lit(False)) \
                & F.get(lines, i + d).isNotNull()
            ends = lambda d: F.coalesce(~F.get(open_lines, i + d), F.lit(False))
            wrapped = (as_long(-1) | as_long(1)) & (ends(-2) | ends(-1) | ends(1) | ends(2))
            endless = (F.size(words(F.get(lines, i))) >= min_words) & ~((i > 0) & goes_on(0)) & ~goes_on(1) & ~wrapped
            return ~is_open | ~(menu | endless)

        return F.transform(open_lines, flows)

    return let(F.transform(lines, lambda line: ~line.rlike(SENTENCE_END)), judged)


def repeated_words(w: Column, size: int = 5) -> Column:
    """Words lying in a ``size``-word window that occurs twice or more.

    Windows are compared by 64-bit hash. A text whose windows are all distinct
    is done after one pass; only the others are sorted.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, j: F.least(F.lit(size), F.coalesce(F.get(starts, j + 1) - p, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeats(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda p, j: F.coalesce(
            (p["h"] == F.get(pairs, j + 1)["h"]), F.lit(False)) | F.when(
            j > 0, p["h"] == F.get(pairs, F.greatest(j - 1, F.lit(0)))["h"]).otherwise(False))
        return let(F.sort_array(F.transform(twice, lambda p: p["i"])), covered)

    def counted(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(pairs, repeats))

    def windows(a: Column) -> Column:
        heads = F.slice(a, F.lit(1), F.greatest(F.size(a) - size + 1, F.lit(0)))
        return F.transform(heads, lambda x, i: F.xxhash64(x, *[F.get(a, i + j) for j in range(1, size)]))

    return let(w, lambda a: let(windows(a), counted)).cast("long")


def clean_lines(docs: DataFrame, text_col: str = "text", max_loss: float = 0.5) -> DataFrame:
    """Judge every document and add what its cleaned text would be.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``clean_text``, ``base_failed`` and ``kept``; an input
    column of the same name is replaced, other columns and all rows stay. A
    missing or empty text has zero counts, an empty clean text and is rejected.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spoken = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    good = let(spoken, lambda lines: let(flowing_lines(lines), lambda flows: F.struct(
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("dup"),
        F.length(F.array_join(lines, "\n")).alias("before"),
        F.array_join(F.filter(lines, lambda line, i: F.get(flows, i) & line_passes(line)), "\n").alias("text"),
    )))
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"),
        F.length(F.array_join(w, "")).cast("long").alias("chars"),
        repeated_words(w).alias("repeated"),
    ))
    judged = docs.withColumns({"_lines": good, "_words": counts, "n_symbols": _count(text, SYMBOLS).cast("long")})
    n, repeated = F.col("_words.n"), F.col("_words.repeated")
    failed = (n < 10) | (100 * repeated > 20 * n)
    return judged.withColumns({
        "n_words": n,
        "word_chars": F.col("_words.chars"),
        "n_dup_lines": F.col("_lines.dup"),
        "n_repeat_words": repeated,
        "clean_text": F.col("_lines.text"),
        "base_failed": failed,
        "kept": ~failed & (F.length("_lines.text") >= (1 - max_loss) * F.col("_lines.before")),
    }).drop("_lines", "_words")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document in ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
