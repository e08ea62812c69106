"""Validate cleaned incidents and conform them to the warehouse schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.dates import incident_date
from casebook.functions.numbers import parse_digits
from casebook.functions.text import is_non_empty, matching_names
from casebook.operators.columns import require_columns
from casebook.operators.duplicates import with_canonical_id
from casebook.schema import ANALYSIS_COLUMNS, EVENT_ID, MEASURES, ROW_ID
from casebook.warehouse.star import ATTRIBUTES, FACTS

REQUIRED_COLUMNS = (ROW_ID, *ANALYSIS_COLUMNS)


def conform(incidents: DataFrame) -> DataFrame:
    """Map cleaned incidents to warehouse column names and types. Invalid values become null."""
    converted_df = incidents.withColumns(
        {
            FACTS.id: parse_digits(F.col(EVENT_ID)),
            "fecha": incident_date(),
            "suicide": parse_digits(F.col("suicide")),
            "subgname": F.col("gsubname"),
        }
    )
    return converted_df.select(FACTS.id, *MEASURES, *ATTRIBUTES)


def _with_key_checks(incidents: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return the incidents with helper columns, and the mutually exclusive key violation rules."""
    require_columns(incidents, REQUIRED_COLUMNS)
    event_id = F.col(EVENT_ID)
    parsed_df = incidents.withColumn("_number", parse_digits(event_id))
    return with_canonical_id(parsed_df, "_number", ROW_ID, "_first_id"), {
        "missing_eventid": ~is_non_empty(event_id),
        "bad_eventid": is_non_empty(event_id) & F.col("_number").isNull(),
        "repeated_eventid": F.col(ROW_ID) > F.col("_first_id"),
    }


def with_rejection_reason(incidents: DataFrame) -> DataFrame:
    """Add a ``reason`` column stating why an incident is rejected, or null if it is valid.

    Among records with the same numeric event id, the one with the smallest ``_id`` is accepted.
    """
    checked_df, rules = _with_key_checks(incidents)
    reason = F.coalesce(
        *(F.when(is_violated, rule_name) for rule_name, is_violated in rules.items())
    )
    return checked_df.select(*incidents.columns, reason.alias("reason"))


def find_load_violations(incidents: DataFrame) -> DataFrame:
    """Return one row for each key or type rule that a cleaned incident violates."""
    checked_df, rules = _with_key_checks(incidents)
    suicide = F.col("suicide")
    rules["bad_suicide"] = is_non_empty(suicide) & parse_digits(suicide).isNull()
    rules["impossible_date"] = incident_date().isNull()
    return checked_df.select(
        ROW_ID, EVENT_ID, F.explode(matching_names(rules)).alias("rule_name")
    )
