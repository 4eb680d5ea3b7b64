"""Reference implementations of the queries in DuckDB SQL, used to cross-check the Spark results.

Each ``.sql`` file contains one SELECT and is named after its result. It can reference archive
tables and any other file's result by name. The statements share no logic with the Spark code.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_statements(*folders: Path) -> dict[str, str]:
    """Load the SQL statements in ``folders``, keyed by name, with dependencies inlined as CTEs."""
    paths = (path for folder in folders or [SQL_DIR] for path in folder.rglob("*.sql"))
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8") for path in sorted(paths)
    }
    dependencies = {
        name: sorted(sql_by_name.keys() & _TABLE_REFERENCE_PATTERN.findall(sql))
        for name, sql in sql_by_name.items()
    }

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        return {name: dependencies[name]} | {
            k: v
            for dep in dependencies[name]
            for k, v in build_dependency_graph(dep).items()
        }

    def build_statement(name: str) -> str:
        cte_names = TopologicalSorter(build_dependency_graph(name)).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
