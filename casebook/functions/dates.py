"""Date expressions over the year, month and day columns, where 0 means unknown."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date; null if it is invalid or outside the years 1 to 9999."""
    parts = [
        F.when(part.between(1, max_value), part).cast("int")
        for part, max_value in ((year, 9999), (month, 12), (day, 31))
    ]
    midnight = [F.lit(0)] * 3
    return F.try_make_timestamp_ntz(*parts, *midnight).cast("date")


def incident_date() -> Column:
    """Return the date of a typed incident, defaulting an unknown month or day to 1."""
    month, day = (
        F.when(F.col(c) == 0, 1).otherwise(F.col(c)) for c in ("imonth", "iday")
    )
    return calendar_date(F.col("iyear"), month, day)


def has_complete_date() -> Column:
    """Check that both the month and the day of a typed incident are known."""
    return (F.col("imonth") != 0) & (F.col("iday") != 0)


def key_period(event_key: Column) -> Column:
    """Extract the four-digit year prefix (0 to 9999) of an incident key, or 0 if it has none.

    Keys are immutable and corrections mostly affect recent incidents, so updates to a table
    partitioned by this value rewrite only a few partitions.
    """
    year = F.regexp_substr(event_key.cast("string"), F.lit(r"\A[0-9]{4}"))
    return F.coalesce(year.cast("int"), F.lit(0))
