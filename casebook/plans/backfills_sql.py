"""DuckDB reference queries for the streaming jobs' final state after the full feed."""

from casebook.plans.shared_sql import (
    ACTIVE_UPDATES,
    ANALYSIS_COLUMNS_SQL,
    OUTCOME_EXPR,
    clean_subquery,
    count_where,
    integer,
)
from casebook.plans.updates_sql import UPSERT_INCIDENT_UPDATES, LATEST_UPDATES
from casebook.schema import ANALYSIS_COLUMNS


def _count_fields_where(condition: str) -> str:
    matches_per_row = " + ".join(
        f"if({name} {condition}, 1, 0)" for name in ANALYSIS_COLUMNS
    )
    return f"sum(if(withdrawn, 0, {matches_per_row}))::BIGINT"


_HAS_INCOMPLETE_DATE = " OR ".join(
    f"coalesce({integer(part)}, 0) = 0" for part in ("imonth", "iday")
)

STREAM_CLEAN_UPDATES = f"SELECT * FROM {clean_subquery(ACTIVE_UPDATES, 'update_id')}"

STREAM_CURRENT_INCIDENTS = f"""
SELECT {ANALYSIS_COLUMNS_SQL}, update_id, n_versions
FROM {LATEST_UPDATES} JOIN (
    SELECT eventid, count(DISTINCT update_id) AS n_versions FROM incident_updates GROUP BY eventid
) USING (eventid)
WHERE withdrawn IS NOT TRUE
"""

STREAM_YEARLY_TREND = f"""
SELECT iyear, success, {OUTCOME_EXPR}, count(*) AS n
FROM {clean_subquery(f"({UPSERT_INCIDENT_UPDATES})", "update_id")} GROUP BY ALL
"""

STREAM_DAILY_QUALITY = f"""
SELECT changed_at::DATE AS changed_on, sum(copies)::BIGINT AS n_deliveries, count(*) AS n_updates,
       {count_where("received_at > changed_at + INTERVAL 24 HOURS")} AS n_late,
       {count_where("withdrawn")} AS n_withdrawn,
       {_count_fields_where("IS NULL")} AS nulos, {_count_fields_where("= ''")} AS vacios,
       {count_where(f"withdrawn IS NOT TRUE AND ({_HAS_INCOMPLETE_DATE})")} AS n_incomplete
FROM (SELECT *, count(*) AS copies FROM incident_updates GROUP BY ALL)
GROUP BY changed_on
"""
