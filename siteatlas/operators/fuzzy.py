"""Find misspelled text with ordinary equi-joins.

One edit (a letter added, dropped or changed) leaves one half of a word as it
was. So two words at most one edit apart always share a key made of a length and
a first or second half: stored words carry the two keys of their own length,
searched ones those of the three lengths they may have been meant to have.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A shorter word with another letter is another word, not a misspelling.
MIN_EDITED_LENGTH = 4


def _half(length: Column) -> Column:
    return F.floor(length / 2).cast("int")


def stored_halves(word: Column) -> Column:
    """The two keys under which a stored word is found."""
    size = F.length(word)
    return F.array(
        F.concat(size, F.lit("<"), word.substr(F.lit(1), _half(size))),
        F.concat(size, F.lit(">"), word.substr(_half(size) + 1, size)),
    )


def searched_halves(word: Column) -> Column:
    """The six keys of which a stored word within one edit has at least one."""
    def keys(size: Column) -> Column:
        rest = size - _half(size)
        return F.array(
            F.concat(size, F.lit("<"), word.substr(F.lit(1), _half(size))),
            F.concat(size, F.lit(">"), word.substr(F.length(word) - rest + 1, rest)),
        )

    return F.flatten(F.transform(F.sequence(F.length(word) - 1, F.length(word) + 1), keys))


def edits(a: Column, b: Column) -> Column:
    """0 for equal words, 1 for one edit between longer words, else NULL."""
    longer = F.least(F.length(a), F.length(b)) >= MIN_EDITED_LENGTH
    return F.when(a == b, 0).when(longer & (F.levenshtein(a, b, 1) == 1), 1)
