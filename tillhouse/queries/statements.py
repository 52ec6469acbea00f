"""Reference SQL in DuckDB's dialect, used to verify query results in tests.

Each file in ``sql/`` is one SELECT over the extracts. It may reference another file as a table, and
may use the parsing macros ``@text``, ``@date``, ``@number`` and ``@instant`` from ``sql/readers/``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_statement(name: str, *extra_folders: Path) -> str:
    """Load the SQL file ``name`` as a single statement, with its dependencies inlined as CTEs."""
    folders = (SQL_FOLDER, SQL_FOLDER / "steps", *extra_folders)
    sql_files = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table in sql_files and table not in ctes:
                add_cte(table)
        ctes[cte_name] = re.sub(r"@(\w+)\((\w+)\)", _expand_reader_macro, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _expand_reader_macro(match: re.Match[str]) -> str:
    template = (SQL_FOLDER / "readers" / f"{match[1]}.sql").read_text(encoding="utf-8")
    return template.strip().replace("$value", match[2])
