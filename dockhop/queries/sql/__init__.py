"""Reference implementations of the queries in plain DuckDB SQL, for tests to compare against.

Each file is named after the result it computes. It can select from the input tables and from other
files by name, and can inline another file's text with a ``{name}`` placeholder.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_texts() -> dict[str, str]:
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    templates = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }
    return {name: template.format(**templates) for name, template in templates.items()}


def get_statement_names() -> frozenset[str]:
    """Return the names accepted by ``build_statement``."""
    return frozenset(_load_sql_texts())


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_texts()[name])
        if table in _load_sql_texts()
    ]
    return [
        cte_name for dep in direct_deps for cte_name in _resolve_dependencies(dep)
    ] + [name]


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_load_sql_texts()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
