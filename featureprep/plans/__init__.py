"""End-to-end jobs, each a function of ``(spark, data_dir)``.

Some jobs have a SQL statement beside them (``<name>.sql``) that states the
same result over the input tables; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def sql_text(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` beside the jobs."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def sql_names() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(_HERE) if n.endswith(".sql"))
