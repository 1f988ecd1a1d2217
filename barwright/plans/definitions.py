"""Reference implementations of the jobs in plain DuckDB SQL, not designed to scale.

The tests compare each job's output with its definition. Each definition is one file in `sql/`. It
declares its dependencies in a `-- uses:` line and uses the `{bar_measures}` placeholder for the
standard bar aggregates.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

BAR_MEASURES_SQL = """
    first(price ORDER BY ts_ns, seqnum, price) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY ts_ns, seqnum, price) AS close,
    sum(size)::BIGINT AS volume,
    sum(price * size) AS liquidity,
    sum(price * size) / nullif(sum(size), 0) AS vwap,
    count(*) AS count
"""


def build_definition_sql(name: str, *extra_folders: Path) -> str:
    """Build one query over the raw table views, with a definition and its dependencies as CTEs."""
    sql_files = {
        file.stem: file
        for folder in (SQL_FOLDER, *extra_folders)
        for file in folder.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql.replace("{bar_measures}", BAR_MEASURES_SQL))

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
