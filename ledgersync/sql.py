"""Reference SQL that defines each query's expected result, for validating Spark jobs with DuckDB.

The statements live in ``sql`` folders next to the code they describe, and read the source
tables as views. A ``-- uses: a, b`` directive includes other statements as CTEs;
``a as b`` includes one under an alias, which may shadow a source table.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def find_sql_files(*roots: Path) -> dict[str, Path]:
    return {
        file.stem: file
        for root in (PACKAGE_DIR, *roots)
        for file in root.glob("*/sql/*.sql")
    }


def load_statement(name: str, *roots: Path) -> str:
    """Load the named statement from this package or ``roots``, with its dependencies as CTEs."""
    sql = find_sql_files(*roots)[name].read_text(encoding="utf-8")
    directives = " ".join(re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE))
    if not (deps := re.findall(r"(\w+)(?: as (\w+))?", directives)):
        return sql
    ctes = ",\n".join(
        f"{alias or dep} AS (\n{load_statement(dep, *roots)})" for dep, alias in deps
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
