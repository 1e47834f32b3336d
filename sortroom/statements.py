"""Reference DuckDB SQL implementations of the jobs, used by the tests to verify results.

Each ``sql/<name>.sql`` next to the jobs is a single SELECT over the input tables, written for
clarity rather than scale. A ``-- uses: a, b as c`` line lists the other files it depends on as
CTEs; ``as`` aliases a file to the name that a later one expects.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_SQL_FOLDERS = ("plans/sql", "plans/sql/shared", "streaming/sql")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    paths = (
        path
        for folder in _SQL_FOLDERS
        for path in (files("sortroom") / folder).iterdir()
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
        if path.name.endswith(".sql")
    }


def _resolve_ctes(reference: str) -> dict[str, str]:
    name, _, alias = reference.partition(" as ")
    uses_match = _USES_PATTERN.search(_load_sql_files()[name])
    ctes = {}
    for dependency in uses_match[1].split(", ") if uses_match else []:
        ctes |= _resolve_ctes(dependency)
    return ctes | {alias or name: _load_sql_files()[name]}


def exists(name: str) -> bool:
    """Return whether the named job has a reference SQL file."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a complete statement from the named SQL file, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
