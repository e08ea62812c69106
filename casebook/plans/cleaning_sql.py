"""DuckDB reference queries for the cleaning jobs."""

from casebook.plans.shared_sql import (
    CLEAN_SUBQUERY,
    count_where,
    date,
    decimal,
    integer,
    typed_subquery,
    union_all,
)
from casebook.schema import INTEGER_COLUMNS, NUMERIC_COLUMNS

CLEAN_INCIDENTS = f"SELECT * FROM {CLEAN_SUBQUERY}"

CAST_NUMERIC_COLUMNS = (
    f"SELECT * FROM {typed_subquery('incidents', [*INTEGER_COLUMNS, 'propvalue'])}"
)

INCIDENT_DATES = f"""
SELECT _id, eventid,
       {date("if(imonth = 0, 1, imonth)", "if(iday = 0, 1, iday)")} AS fecha,
       imonth = 0 OR iday = 0 AS imputed
FROM {typed_subquery("incidents")}
"""

CLEANING_LOSS_AUDIT = union_all(f"""
    SELECT '{name}' AS column_name,
           {count_where("coalesce(raw, '') = ''")} AS n_blank,
           {count_where("raw <> '' AND converted IS NULL")} AS n_unreadable,
           {count_where("converted <> number")} AS n_truncated,
           {count_where("number = 0")} AS n_zero,
           {count_where("converted = number AND number <> 0")} AS n_other
    FROM (
        SELECT {name} AS raw, {decimal(name)} AS number,
               {integer(name) if name in INTEGER_COLUMNS else decimal(name)} AS converted
        FROM incidents
    )
    """ for name in NUMERIC_COLUMNS)
