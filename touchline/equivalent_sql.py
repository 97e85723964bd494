"""Single-node reference SQL that defines a job's expected output.

Most jobs have a ``sql/<job>.sql`` file next to their code: a straightforward DuckDB query over the dataset's
tables, not optimised for scale. The tests compare each job's output with its reference query.

A statement may apply the macros below to a column, and use ``@name`` to inline another statement as a subquery.
"""

import re
from collections.abc import Mapping
from pathlib import Path

from touchline.functions.football import COUNTRIES, POSITIONS


def _build_when_clauses(mapping: Mapping[str, str]) -> str:
    return " ".join(
        f"WHEN '{label}' THEN '{value}'" for label, value in mapping.items()
    )


_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]+"
# Macro templates by name, with ``#`` as the column placeholder. A template may use macros defined after it.
SQL_MACROS = {
    "standard_position": f"(CASE strip(#) {_build_when_clauses(POSITIONS)} ELSE 'Unknown' END)",
    "country_code": f"(CASE strip(#) {_build_when_clauses(COUNTRIES)} ELSE strip(#) END)",
    "parse_day": r"TRY_CAST(regexp_extract(strip(#), '^\d{4}-\d\d-\d\d') AS DATE)",
    "strip": f"regexp_replace(#, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')",
    "null_if_missing": "(CASE WHEN # NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') THEN # END)",
}


def list_sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_macros(statement: str) -> str:
    """Expand the ``@name`` references and macros in a SQL statement."""
    statement = re.sub(
        r"@(\w+)", lambda match: f"(\n{equivalent_sql(match[1])})", statement
    )
    for name, template in SQL_MACROS.items():
        for column in set(re.findall(rf"\b{name}\(([\w.]+)\)", statement)):
            statement = statement.replace(
                f"{name}({column})", template.replace("#", column)
            )
    return statement


def equivalent_sql(name: str) -> str:
    """Load the named statement and expand it into executable SQL."""
    return expand_macros(list_sql_files()[name].read_text(encoding="utf-8"))
