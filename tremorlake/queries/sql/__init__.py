"""DuckDB SQL reference implementations of the queries, using views named after the input tables.

The statements are intentionally brute force: they serve as documentation and for testing the queries on small tables.
Each file is named after its query and may reference the CTEs in ``shared`` by file name.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_statements() -> dict[str, str]:
    """Load the reference SQL statements, including their shared CTEs, keyed by query name."""
    return {
        name: prepend_shared_ctes(sql)
        for name, sql in _read_sql_files(files(__name__)).items()
    }


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement references, in dependency order."""
    shared_ctes = _read_sql_files(files(__name__) / "shared")
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", re.sub("--.*", "", sql)):
            if token in shared_ctes and token not in required_ctes:
                collect_dependencies(shared_ctes[token])
                required_ctes[token] = f"{token} AS (\n{shared_ctes[token]})"

    collect_dependencies(statement)
    return (
        "WITH {}\nSELECT * FROM (\n{})".format(
            ",\n".join(required_ctes.values()), statement
        )
        if required_ctes
        else statement
    )


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    paths = sorted(
        (path for path in folder.iterdir() if path.name.endswith(".sql")),
        key=lambda path: path.name,
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }
