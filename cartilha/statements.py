"""Load the `.sql` files next to the jobs. Each defines a job's result in plain DuckDB SQL over the input tables.

They serve as an independent reference implementation for testing the Spark jobs, and as a quick way to learn
what a job returns. A file may start with two kinds of header comment:

    -- uses: other, statements    dependencies whose results it reads as tables
    -- omits: some, columns       columns that the job also returns but that SQL cannot express
"""

import re
from dataclasses import dataclass
from graphlib import TopologicalSorter
from pathlib import Path


@dataclass(frozen=True)
class Statement:
    """An executable SQL query and the job output columns that it omits."""

    text: str
    omits: list[str]


def _parse_header_list(sql: str, label: str) -> list[str]:
    return [
        name
        for line in re.findall(rf"^-- {label}: (.*)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]


def load_sql_statements(*extra_dirs: Path) -> dict[str, Statement]:
    """Load all statements in the package and `extra_dirs`, keyed by name, with dependencies inlined as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        graph = {name: _parse_header_list(sql_by_name[name], "uses")}
        for dependency in graph[name]:
            graph |= build_dependency_graph(dependency)
        return graph

    def build_query(name: str) -> str:
        ctes = [
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in TopologicalSorter(
                build_dependency_graph(name)
            ).static_order()
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {
        name: Statement(build_query(name), _parse_header_list(sql, "omits"))
        for name, sql in sql_by_name.items()
    }
