"""DuckDB reference queries for the incident state after applying the update feed."""

from casebook.plans.shared_sql import (
    ANALYSIS_COLUMNS_SQL,
    clean_subquery,
    count_where,
    sorted_matching_names,
)
from casebook.schema import ANALYSIS_COLUMNS

_BASE_RELEASE = f"""(
SELECT {ANALYSIS_COLUMNS_SQL}, NULL::BIGINT AS update_id FROM incidents WHERE eventid <> ''
QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY _id) = 1)"""

LATEST_UPDATES = """(
SELECT * FROM incident_updates WHERE eventid <> ''
QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY changed_at DESC, update_id DESC) = 1)"""

UPSERT_INCIDENT_UPDATES = f"""
SELECT * FROM {_BASE_RELEASE} ANTI JOIN incident_updates USING (eventid)
UNION ALL
SELECT {ANALYSIS_COLUMNS_SQL}, update_id FROM {LATEST_UPDATES} WHERE withdrawn IS NOT TRUE
"""

REWRITE_CHANGED_YEARS = f"""
WITH states AS (
    SELECT false AS is_after, * FROM {_BASE_RELEASE}
    UNION ALL
    SELECT true, * FROM ({UPSERT_INCIDENT_UPDATES})
)
SELECT iyear, {count_where("NOT is_after")} AS rows_before, {count_where("is_after")} AS rows_after,
       coalesce(sum(nkill) FILTER (WHERE is_after), 0)::BIGINT AS killed_after,
       bool_or(eventid IN (SELECT eventid FROM {LATEST_UPDATES})) AS touched
FROM {clean_subquery("states", "is_after")} GROUP BY iyear
"""

_RELEASE_CHANGED_COLUMNS = sorted_matching_names(
    {c: f"was.{c} IS DISTINCT FROM now.{c}" for c in ANALYSIS_COLUMNS}
)

RELEASE_DIFF = f"""
SELECT coalesce(was.eventid, now.eventid) AS eventid,
       CASE WHEN was.eventid IS NULL THEN 'added' WHEN now.eventid IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       if(was.eventid = now.eventid, {_RELEASE_CHANGED_COLUMNS}, []) AS changed_columns
FROM {_BASE_RELEASE} AS was FULL JOIN ({UPSERT_INCIDENT_UPDATES}) AS now ON was.eventid = now.eventid
WHERE len({_RELEASE_CHANGED_COLUMNS}) > 0
"""

_VERSION_CHANGED_COLUMNS = sorted_matching_names(
    {c: f"{c} IS DISTINCT FROM lag({c}) OVER edits" for c in ANALYSIS_COLUMNS}
)

INCIDENT_HISTORY = f"""
SELECT eventid, row_number() OVER edits AS version, update_id, withdrawn IS TRUE AS withdrawn,
       changed_at AS valid_from, lead(changed_at) OVER edits AS valid_to,
       if(row_number() OVER edits > 1, {_VERSION_CHANGED_COLUMNS}, []) AS changed_columns
FROM (SELECT DISTINCT * FROM incident_updates WHERE eventid <> '')
WINDOW edits AS (PARTITION BY eventid ORDER BY changed_at, update_id)
"""
