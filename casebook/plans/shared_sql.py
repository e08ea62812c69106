"""Building blocks of the DuckDB statements in the ``*_sql`` modules.

The statements read views named after the tables. They are written for clarity and not for scale,
with whole-table windows and self-joins, so they share no method with the jobs that they check.
"""

from __future__ import annotations

from collections.abc import Iterable

from casebook.schema import ANALYSIS_COLUMNS, DECIMAL_COLUMNS, INTEGER_COLUMNS

ANALYSIS_COLUMNS_SQL = ", ".join(ANALYSIS_COLUMNS)
OUTCOME_EXPR = "CASE success WHEN 1 THEN 'Exitoso' WHEN 0 THEN 'Fallido' END AS outcome"

_NUMBER_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"


def union_all(selects: Iterable[str]) -> str:
    """All the rows of several statements."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def count_where(condition: str) -> str:
    """The number of rows that meet a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def decimal(text: str) -> str:
    """A text as a finite double, or null."""
    number = f"TRY_CAST(trim({text}) AS DOUBLE)"
    is_number = f"regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({number})"
    return f"CASE WHEN {is_number} THEN {number} END"


def integer(text: str) -> str:
    """A text as a truncated 64-bit integer, or null."""
    return f"TRY_CAST(trunc({decimal(text)}) AS BIGINT)"


def parse_digits(text: str) -> str:
    """A text of just 1 to 18 digits as an integer, or null."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,18}}') THEN {text}::BIGINT END"
    )


def date(month: str = "imonth", day: str = "iday") -> str:
    """The date of a typed incident, or null if there is no such day."""
    written = f"printf('%04d-%02d-%02d', iyear, {month}, {day})"
    in_range = f"iyear BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND 31"
    return f"CASE WHEN {in_range} THEN TRY_CAST({written} AS DATE) END"


def typed_subquery(source: str, integers: Iterable[str] = INTEGER_COLUMNS) -> str:
    """A subquery with the numeric columns of ``source`` converted leniently."""
    readers = dict.fromkeys(DECIMAL_COLUMNS, decimal) | dict.fromkeys(integers, integer)
    converted = ", ".join(
        f"coalesce({read(name)}, 0) AS {name}" for name, read in readers.items()
    )
    return f"(SELECT * REPLACE ({converted}) FROM {source})"


def clean_subquery(source: str, key: str) -> str:
    """A subquery with ``key`` and the typed fields of the rows that have a month and a day."""
    return f"(SELECT {key}, {ANALYSIS_COLUMNS_SQL} FROM {typed_subquery(source)} WHERE imonth <> 0 AND iday <> 0)"


def sorted_matching_names(conditions: dict[str, str]) -> str:
    """The list of the names whose condition holds, in code-point order."""
    parts = (
        f"CASE WHEN {conditions[n]} THEN ['{n}'] ELSE [] END"
        for n in sorted(conditions)
    )
    return f"flatten([{', '.join(parts)}])"


CLEAN_SUBQUERY = clean_subquery("incidents", "_id")

ACTIVE_UPDATES = "(SELECT DISTINCT * FROM incident_updates WHERE withdrawn IS NOT TRUE)"
