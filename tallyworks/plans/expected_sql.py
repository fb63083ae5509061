"""DuckDB reference SQL for the expected query results, run against views named after the raw tables."""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parents[1].glob("**/expected/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def get_statement_names() -> set[str]:
    """Return the names of all statements, including both queries and their shared CTEs."""
    return set(_load_statements())


def expected_sql(name: str) -> str:
    """Build the query in ``expected/<name>.sql``, prepending its ``-- uses:`` dependencies as CTEs."""
    statements, cte_names = _load_statements(), []

    def visit(statement_name: str) -> None:
        uses_match = re.search(
            r"^-- uses: (.+)$", statements[statement_name], re.MULTILINE
        )
        for dependency in uses_match[1].split(", ") if uses_match else ():
            visit(dependency)
        if statement_name not in cte_names:
            cte_names.append(statement_name)

    visit(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
