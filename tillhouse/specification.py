"""Reference SQL that specifies the expected result of each query.

Each package keeps its reference queries in its ``sql`` directory. They run on DuckDB over views
named after the extracts and favor simplicity over scalability. Tests compare every Spark job with
its reference query. A ``-- uses: a, b`` line lets a query read other queries as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_specification(name: str) -> bool:
    """Return whether ``name`` has a reference query. Approximate and ML results have none."""
    return name in _SQL_FILES


def build_sql_query(name: str) -> str:
    """Return the named reference query with its dependencies inlined as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _SQL_FILES[name].read_text()
    ctes = ",\n".join(
        f"{cte} AS (\n{_SQL_FILES[cte].read_text()})" for cte in (*dependencies, name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    header = re.search(r"^-- uses: (.+)$", _SQL_FILES[name].read_text(), re.MULTILINE)
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            [
                *(query for dep in direct_deps for query in _resolve_dependencies(dep)),
                name,
            ]
        )
    )
