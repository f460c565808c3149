"""Reference SQL statements for validating query results with DuckDB.

Each query's statement is in its package's `sql` folder and may use the common table expressions
(CTEs) in `definitions.sql`. It reads the input tables through views with the same names.
"""

import re
from importlib.resources import files

_PACKAGES = ["arbordex.plans", "arbordex.jobs"]


def load_statements() -> dict[str, str]:
    """Load all SQL statements with their required CTEs, keyed by query name."""
    sources = (
        source for package in _PACKAGES for source in (files(package) / "sql").iterdir()
    )
    return {
        source.name.removesuffix(".sql"): prepend_ctes(source.read_text("utf-8"))
        for source in sorted(sources, key=lambda source: source.name)
    }


def prepend_ctes(query: str) -> str:
    """Prepend the CTEs that a query depends on, directly or transitively."""
    definitions_sql = (files("arbordex") / "definitions.sql").read_text("utf-8")
    required_ctes: list[str] = []
    for cte in reversed(definitions_sql.strip().split("\n\n")):
        cte_name = re.search(r"^(\w+) AS \(", cte, re.MULTILINE)[1]
        if any(re.search(rf"\b{cte_name}\b", sql) for sql in (query, *required_ctes)):
            required_ctes.insert(0, cte)
    if not required_ctes:
        return query
    return "WITH\n" + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{query}\n)"
