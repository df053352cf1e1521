"""Reference DuckDB SQL definitions of the queries, used to independently verify the Spark plans.

Each ``<name>.sql`` file is stored next to its query's code. It references raw tables by name, and
may also reference other definitions declared in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def build_statement(name: str) -> str:
    """Build a single statement over the raw tables, including the definition's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(definitions()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
