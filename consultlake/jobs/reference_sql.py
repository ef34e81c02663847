"""Reference SQL for the jobs, used to cross-check them with an independent engine.

Each ``sql/<job>.sql`` states in plain SQL (DuckDB dialect, tables registered as views under their
names) what the job of the same name returns. A file that begins with ``-- uses: a, b`` continues
the shared lists of common table expressions ``a.sql`` then ``b.sql``.
"""

from __future__ import annotations

from importlib import resources

SHARED = ("landed",)


def _text(name: str) -> str:
    return resources.files("consultlake.jobs").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    body = _text(name)
    first = body.splitlines()[0].strip() if body else ""
    if not first.startswith("-- uses:"):
        return body
    parts = [p.strip() for p in first[len("-- uses:"):].split(",")]
    return "\n".join(_text(p).rstrip() for p in parts) + "\n" + body


def reference_names() -> list[str]:
    folder = resources.files("consultlake.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] not in SHARED)


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_names()}
