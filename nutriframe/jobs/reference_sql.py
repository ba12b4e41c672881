"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<name>.sql`` file is the final query of job ``name``, written
for an embedded SQL engine (DuckDB dialect) over the release tables
registered as views under their own names.  It reads the shared stages in
``sql/curation_stages.sql``.  The tests run it beside the Spark job and
compare the rows; it is an independent statement of each result, not the
plan Spark runs.
"""

from __future__ import annotations

from importlib import resources

_STAGES = "curation_stages"


def _read(name: str) -> str:
    return resources.files("nutriframe.jobs").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("nutriframe.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] != _STAGES)


def reference_sql(name: str) -> str:
    """The complete SQL text of job ``name``, with the shared stages in front."""
    body = _read(name).strip()
    stages = _read(_STAGES).strip()
    if body.startswith(","):
        return f"WITH {stages}\n{body}"
    return f"WITH {stages}\n{body}"
