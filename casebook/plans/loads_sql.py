"""DuckDB reference queries for the expected results of the warehouse load jobs."""

from casebook.plans.shared_sql import (
    CLEAN_SUBQUERY,
    clean_subquery,
    count_where,
    date,
    parse_digits,
    union_all,
)
from casebook.plans.warehouse_reports_sql import EXTRACT_ANALYTIC_TABLE
from casebook.schema import MEASURES
from casebook.warehouse.star import (
    DIMENSIONS,
    INCIDENT_COLUMN_MAP,
    LOCATION,
    WEAPON,
    Table,
)


def _natural_key_columns(dimension: Table) -> list[str]:
    return [INCIDENT_COLUMN_MAP.get(name, name) for name in dimension.attributes]


def _has_complete_key(dimension: Table) -> str:
    return " AND ".join(
        f"{column} IS NOT NULL" for column in _natural_key_columns(dimension)
    )


# Maps each column to the SQL condition under which a load retains its value.
_RETENTION_CONDITIONS = dict.fromkeys(MEASURES, "true") | {
    column: _has_complete_key(dimension)
    for dimension in DIMENSIONS
    for column in _natural_key_columns(dimension)
}
_ROUND_TRIP_COLUMNS = ", ".join(
    f"CASE WHEN {condition} THEN {c} END AS {c}"
    for c, condition in _RETENTION_CONDITIONS.items()
)


def _conform_subquery(source: str) -> str:
    return f"""(
    SELECT * REPLACE ({parse_digits("eventid")} AS eventid, {parse_digits("suicide")} AS suicide),
           {date()} AS fecha
    FROM {source})"""


_LOADED_INCIDENTS = f"""(
SELECT * FROM {_conform_subquery(CLEAN_SUBQUERY)} WHERE eventid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY _id) = 1)"""

_VALIDATION_RULES = {
    "missing_eventid": "coalesce(eventid, '') = ''",
    "bad_eventid": "eventid <> '' AND number IS NULL",
    "repeated_eventid": "number IS NOT NULL AND _id > first_id",
    "bad_suicide": f"suicide <> '' AND {parse_digits('suicide')} IS NULL",
    "impossible_date": f"{date()} IS NULL",
}

VALIDATE_BEFORE_LOAD = f"""
WITH numbered AS (
    SELECT *, {parse_digits("eventid")} AS number, min(_id) OVER (PARTITION BY number) AS first_id
    FROM {CLEAN_SUBQUERY}
)
""" + union_all(
    f"SELECT _id, eventid, '{rule}' AS rule_name FROM numbered WHERE {violation_condition}"
    for rule, violation_condition in _VALIDATION_RULES.items()
)

BUILD_LOCATION_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY {", ".join(_natural_key_columns(LOCATION))}) AS id_ubicacion, *
FROM (
    SELECT {", ".join(_natural_key_columns(LOCATION))}, count(*) AS n_incidents
    FROM {CLEAN_SUBQUERY} WHERE {_has_complete_key(LOCATION)} GROUP BY ALL
)
"""

REFRESH_WAREHOUSE = f"SELECT eventid, {_ROUND_TRIP_COLUMNS} FROM {_LOADED_INCIDENTS}"

_DIMENSION_SIZES = union_all(f"""
    SELECT '{dimension.name}', count(*), nullif(count(*), 0) FROM (
        SELECT DISTINCT {", ".join(_natural_key_columns(dimension))} FROM loaded WHERE {_has_complete_key(dimension)}
    )
    """ for dimension in DIMENSIONS)

RESUME_WAREHOUSE_REFRESH = f"""
WITH loaded AS {_LOADED_INCIDENTS}, sizes(table_name, n_rows, max_id) AS (
    {_DIMENSION_SIZES}
    UNION ALL SELECT 'FACT_ATAQUES', count(*), max(eventid) FROM loaded
    UNION ALL SELECT 'PUENTE_USA', count(*), max(eventid) FROM loaded WHERE {_has_complete_key(WEAPON)}
)
SELECT table_name, n_rows, n_rows AS n_keys, max_id, 0::BIGINT AS n_orphans FROM sizes
"""

WAREHOUSE_ROUND_TRIP_LOSS = f"WITH loaded AS {_LOADED_INCIDENTS} " + union_all(f"""
    SELECT '{name}' AS column_name, count(*) AS n_before, {count_where(condition)} AS n_after,
           {count_where(f"NOT ({condition})")} AS n_lost, 0::BIGINT AS n_changed
    FROM loaded WHERE {name} IS NOT NULL
    """ for name, condition in _RETENTION_CONDITIONS.items())

MERGE_UPDATES_INTO_WAREHOUSE = f"""
WITH winners AS (
    SELECT *, {parse_digits("eventid")} AS number FROM incident_updates WHERE number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * FROM ({EXTRACT_ANALYTIC_TABLE}) WHERE eventid NOT IN (SELECT number FROM winners)
UNION ALL
SELECT eventid, {_ROUND_TRIP_COLUMNS}
FROM {_conform_subquery(clean_subquery("winners", "withdrawn"))} WHERE withdrawn IS NOT TRUE
"""

_DISTINCT_MEMBERS = union_all(f"""
    SELECT '{dimension.name}', count(*), max(id) FROM (
        SELECT min({dimension.id}) AS id
        FROM {dimension.export_name} GROUP BY {", ".join(dimension.attributes)}
    )
    """ for dimension in DIMENSIONS)

REPAIR_WAREHOUSE_KEYS = f"""
WITH links AS (
    SELECT DISTINCT id_ataque, weaptype1_txt, weapsubtype1_txt
    FROM dw_puente_usa JOIN dw_arma USING (id_arma) SEMI JOIN dw_fact_ataques USING (id_ataque)
), sizes(table_name, n_rows, max_id) AS (
    {_DISTINCT_MEMBERS}
    UNION ALL SELECT 'FACT_ATAQUES', count(DISTINCT id_ataque), max(id_ataque) FROM dw_fact_ataques
    UNION ALL SELECT 'PUENTE_USA', count(*), max(id_ataque) FROM links
)
SELECT table_name, n_rows, n_rows AS n_keys, max_id, 0::BIGINT AS n_orphans FROM sizes
"""
