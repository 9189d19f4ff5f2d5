"""Reference SQL queries that define each job's expected output.

Each query lives in a ``sql`` directory next to the job's code and is written for DuckDB, favouring
clarity over scalability. A query may reference source tables and other queries by name.
The tests validate the Spark jobs against them, and analysts can run them on a data extract.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_query_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_SQL_FILES)


def load_query(name: str) -> str:
    """Return a self-contained query over the source tables, with dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
