"""Reference SQL for the jobs: independent statements of what a job returns, written for
an embedded SQL engine over the same tables (registered as views under their names).

They exist to test the jobs; the jobs themselves never run them.
"""

from __future__ import annotations

from importlib import resources

# Other ways to the same result as the job whose SQL they share.
SHARED = {
    "curve_catalog_history_backfill": "curve_catalog_history",
    "curve_catalog_history_stream": "curve_catalog_history",
}


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when the job has none."""
    path = resources.files("tablewright.plans").joinpath("sql", f"{SHARED.get(name, name)}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("tablewright.plans").joinpath("sql")
    return sorted([*SHARED, *(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))])
