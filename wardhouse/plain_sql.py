"""Reference implementations of each job in plain DuckDB SQL, for tests and documentation.

The statements are stored one per file in the `sql` folder of their job's package. They favour clarity
over scalability, share no logic with the Spark code, and reference each other by file name.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by file name without the extension."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def resolve_dependencies(statement: str) -> list[str]:
    """Return the names of the transitive dependencies of `statement` in topological order."""
    dependencies: list[str] = []
    for relation in _RELATION_PATTERN.findall(statement):
        if relation in statements() and relation not in dependencies:
            dependencies += [*resolve_dependencies(statements()[relation]), relation]
    return list(dict.fromkeys(dependencies))


def build_standalone_sql(name: str) -> str:
    """Build one query with its dependencies as CTEs. Only the input tables need to be registered by name."""
    select = f"SELECT * FROM {name}"
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{statements()[cte_name]}\n)"
        for cte_name in resolve_dependencies(select)
    ]
    return "WITH " + ",\n".join(ctes) + f"\n{select}"
