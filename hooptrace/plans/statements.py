"""Reference implementations of the queries in plain DuckDB SQL over the season's tables.

The statements are written to be easy to verify, not to scale. Tests compare the Spark query
results against them. A file whose first line is ``-- uses: a, b`` can select from the
statements ``a`` and ``b`` as CTEs.
"""

from functools import cache
from importlib.resources import files

_USES_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package_dir in files("hooptrace.plans").iterdir()
        if package_dir.is_dir()
        for entry in package_dir.iterdir()
        if entry.name.endswith(".sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    first_line = _load_statements()[name].splitlines()[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).split(",")
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    all_deps = [
        cte_name
        for dep in map(str.strip, direct_deps)
        for cte_name in (*_resolve_dependencies(dep), dep)
    ]
    return list(dict.fromkeys(all_deps))


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_statements()


def build_statement(name: str) -> str:
    """Build a self-contained query for ``name``, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
