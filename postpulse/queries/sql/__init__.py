"""Reference DuckDB SQL for the queries, used to cross-check results against a second engine.

The statements favour clarity over speed: they expand every window and test every edge. Each file
is a single SELECT over the input tables and the dependencies listed in its ``-- uses:`` line.
"""

import re
from importlib.resources import files


def _source(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of a SQL file in topological order."""
    header = re.search(r"^-- uses: (.+)$", _source(name), re.MULTILINE)
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in (*_resolve_dependencies(dep), dep)
        )
    )


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies inlined as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_source(cte_name)}\n)"
        for cte_name in (*_resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
