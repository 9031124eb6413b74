"""Reference statements of the jobs in DuckDB SQL.

``layers.sql`` states every layer (snapshot, current, curated, fact and
dimensions) as common table expressions over ``feed_files``, ``feed_lines``
and ``load_runs``; each ``<job>.sql`` file is a final SELECT (optionally
preceded by more expressions) over them.  Tests run these with DuckDB on
the same Parquet tables and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have a reference statement."""
    out = []
    for entry in resources.files(__package__).iterdir():
        n = entry.name
        if n.endswith(".sql") and n != "layers.sql":
            out.append(n[: -len(".sql")])
    return sorted(out)


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for job ``name``."""
    layers = "\n".join(
        line for line in _text("layers").splitlines() if not line.lstrip().startswith("--")
    )
    return f"WITH {layers}\n{_text(name)}"
