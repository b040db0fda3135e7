"""Text cleanup expressions used when registries are brought to one schema."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that become "_" in a column name: each run of whitespace, each dot
# and each slash.
NAME_SEPARATORS = re.compile(r"\s+|\.|/")

# Whitespace that is trimmed off a registry's values.
_BLANKS = " \t\n\x0b\f\r"


def normalize_name(name: str) -> str:
    """Column name cleanup: whitespace runs, dots and slashes become "_", then lower case.

    ``"Seq. No."`` becomes ``"seq__no_"``; ``"ZIP CODE"`` becomes ``"zip_code"``.
    """
    return NAME_SEPARATORS.sub("_", name).lower()


def strip_blanks(c: Column) -> Column:
    """Remove whitespace (blanks, tabs, line breaks) around a text value."""
    # Every field of every file goes through here; a regular expression would search its whole text.
    return F.btrim(c, F.lit(_BLANKS))


def keep_code_chars(c: Column) -> Column:
    """Delete every character other than digits and "-" from free text."""
    return F.regexp_replace(c, r"[^0-9-]", "")


def code_prefix(c: Column, n: int) -> Column:
    """The first ``n`` characters of a code held as text; NULL stays NULL."""
    return F.substring(c, 1, n)


def concat_na(*parts: Column | str, na_text: str = "NA") -> Column:
    """Concatenate text, writing a missing part as ``na_text``.

    ``concat_na(building, lit(" "), street)`` gives ``"12 NA"`` when the street
    is missing, which keeps addresses built from partial fields sortable.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat(*[F.coalesce(c.cast("string"), F.lit(na_text)) for c in cols])


def pad_left(c: Column, width: int, pad: str = "0") -> Column:
    """Left-pad to ``width`` characters; longer values are left unchanged."""
    return F.when(F.length(c) < width, F.lpad(c, width, pad)).otherwise(c)


def whole_number(c: Column) -> Column:
    """The whole-number value of text as an int, else NULL.

    ``"02134"`` is 2134, ``" 60615"`` is 60615; ``"60615-1234"``, ``"IL"``, ``"60615D"`` and
    ``"1.5"`` are NULL. Integer columns pass through unchanged.
    """
    text = strip_blanks(c.cast("string"))
    # The cast alone would also take suffixes and hexadecimal forms, such as "60615D".
    d = F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    ok = (~F.isnan(d)) & (d == F.floor(d)) & (F.abs(d) <= F.lit(2147483647.0))
    return F.when(ok, d.cast("int"))


def is_one_of(c: Column, values: list[str]) -> Column:
    """Exact membership test that is false, not NULL, for a missing value."""
    return F.coalesce(c.isin(values), F.lit(False))
