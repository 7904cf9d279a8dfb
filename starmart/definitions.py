"""Reference SQL definitions of the library's results.

Each package keeps one DuckDB query per result in its `sql` directory. The queries specify a job's expected
output without regard to performance, and the tests validate every job against its query. A query may
reference another one by its file name.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_definition_files(extra_dirs: Iterable[Path] = ()) -> dict[str, Path]:
    """Return the paths of all SQL files in the library and `extra_dirs`, keyed by query name."""
    search_dirs = [Path(__file__).parent, *extra_dirs]
    return {
        file.stem: file
        for directory in search_dirs
        for file in sorted(directory.rglob("*.sql"))
    }


def load_definition(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Return the named query with its dependencies prepended as CTEs, so it reads only source tables."""
    files = find_definition_files(extra_dirs)
    queries: dict[str, str] = {}

    def add_query(query_name: str) -> None:
        sql = files[query_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in files and dependency not in queries:
                add_query(dependency)
        queries[query_name] = sql

    add_query(name)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
