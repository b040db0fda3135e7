"""Entry points: one ``(spark, data_dir)`` function per report or export.

``data_dir`` is a folder holding the input tables as ``{name}.parquet``. Every
function returns a DataFrame without collecting it; those that export also
write their files (into the shared checkpoint folder unless a folder is given).

Where a report's result can be stated in plain SQL, the SQL sits beside its
code as ``sql/{name}.sql`` (DuckDB dialect, tables as views under their
names) and the tests compare the two. A statement may read another report's
result as ``<<name>>``.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement of report ``name``, or None when it has none."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    if not f.is_file():
        return None
    return re.sub(r"<<(\w+)>>", lambda m: f"({reference_sql(m[1])})", f.read_text().rstrip().rstrip(";"))


def reference_sql_names() -> list[str]:
    d = resources.files(__package__).joinpath("sql")
    if not d.is_dir():
        return []
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
