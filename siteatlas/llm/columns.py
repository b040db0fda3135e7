"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda Spark evaluates a column expression again for every
    element; a lambda variable is evaluated once and can be read freely.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a missing text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only and leave every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def char_ngrams(text: Column, size: int) -> Column:
    """Every substring of ``size`` characters, in order."""
    return let(text, lambda t: F.when(
        F.length(t) >= size,
        F.transform(F.sequence(F.lit(1), F.length(t) - size + 1), lambda i: t.substr(i, F.lit(size))),
    ).otherwise(F.array().cast("array<string>")))
