"""Reference implementations of the named queries in plain DuckDB SQL.

The statements are written for clarity, not scale, and the tests compare the Spark results to them.
A SQL file can select from any other file by name, which includes that file as a CTE.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def has_statement(name: str) -> bool:
    """Check whether ``<name>.sql`` exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and its dependencies as CTEs in one query over the input table views."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency not in ctes and has_statement(dependency):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
