"""Reference implementations of the jobs in DuckDB SQL. Tests compare each job's output with its reference query.

The queries favor clarity and correctness over performance, and read the tables in a data directory as views.
A query starting with "-- uses: a, b" includes the common table expressions (CTEs) in shared/a.sql and shared/b.sql.
"""

from __future__ import annotations

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def load_statements() -> dict[str, str]:
    """Load the reference SQL statements, keyed by job name."""
    filenames = sorted(
        entry.name
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        filename.removesuffix(".sql"): prepend_shared_ctes(_read(filename))
        for filename in filenames
    }


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs listed in the statement's `-- uses:` directive, if any."""
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    header, body = sql.split("\n", 1)
    ctes = ",\n".join(
        _read(f"shared/{name.strip()}.sql")
        for name in header.removeprefix(_USES_DIRECTIVE).split(",")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def _read(filename: str) -> str:
    return resources.files(__name__).joinpath(filename).read_text().strip()
