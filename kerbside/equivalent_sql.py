"""Reference DuckDB SQL for each query, used as documentation and as a test oracle.

Each statement is stored in ``sql/<name>.sql`` next to the query's module. It can reference the
input tables and other statements by name.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from pathlib import Path

TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(*directories: Path) -> dict[str, str]:
    """Load SQL statements by name from the given directories, defaulting to this package."""
    directories = directories or (Path(__file__).parent,)
    paths = [
        path for directory in directories for path in directory.glob("*/sql/*.sql")
    ]
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_equivalent_sql(name: str, statements: Mapping[str, str] | None = None) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    statements = statements or load_statements()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            ref
            for ref in TABLE_REFERENCE_PATTERN.findall(statements[current])
            if ref in statements
        ]
        pending += [ref for ref in dependencies[current] if ref not in dependencies]
    ctes = [
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
