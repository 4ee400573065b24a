"""Build reference SQL to cross-check a job's result with DuckDB on data that fits on one machine.

``<job>.sql`` is stored next to the job's code and defines its result for the default parameters. It reads each
table through a view of the same name. It may use the CTEs in ``plans/shared_subqueries.sql`` and the macros
``as_number(column)``, ``as_money(column)`` and ``as_time(column)``; this module inlines both.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_PARSERS = {
    "number": (r"-?\d{1,12}(\.\d{1,3})?", "DECIMAL(18,3)"),
    "money": (r"-?\d{1,12}(\.\d{1,2})?", "DECIMAL(18,2)"),
    "time": (r"(19|20|21)\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "TIMESTAMP"),
}


def _parser_call(call: re.Match) -> str:
    (pattern, data_type), trimmed_expr = _PARSERS[call[1]], f"trim({call[2]}, ' ')"
    return f"(CASE WHEN regexp_full_match({trimmed_expr}, '{pattern}') THEN TRY_CAST({trimmed_expr} AS {data_type}) END)"


def _load_shared_ctes() -> dict[str, str]:
    sql = (files("tillstone.plans") / "shared_subqueries.sql").read_text(
        encoding="utf-8"
    )
    return {
        match[1]: match[0]
        for match in re.finditer(r"^(\w+) AS \(\n.*?^\)", sql, re.DOTALL | re.MULTILINE)
    }


def build_duckdb_sql(job: Callable) -> str | None:
    """Return a self-contained query for the job's result, or None if the job has no reference SQL."""
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_file := files(package) / f"{job.__name__}.sql").is_file()
    ):
        return None
    query = sql_file.read_text(encoding="utf-8")
    required_ctes = []
    for name, cte in reversed(_load_shared_ctes().items()):
        if re.search(rf"\b{name}\b", "\n".join([query, *required_ctes])):
            required_ctes.insert(0, cte)
    if required_ctes:
        query = "WITH " + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{query})"
    return re.sub(r"\bas_(number|money|time)\(([\w.]+)\)", _parser_call, query)
