"""Reference implementations of each query in plain DuckDB SQL, using brute force where that is clearest.

The jobs do not use these files; the tests use them to compute expected results. Each file is a single ``SELECT``
over the raw tables and the results of other files, which it references by name.
"""

from __future__ import annotations

import re
from pathlib import Path


def build_sql_statement(name: str, *extra_dirs: Path) -> str:
    """Build a runnable statement from the named SQL file, including its transitive dependencies as CTEs."""
    files = {
        file.stem: file
        for directory in (Path(__file__).parent, *extra_dirs)
        for file in directory.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
