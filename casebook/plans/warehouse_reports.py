"""Warehouse reports: the denormalized table, aggregates, rankings and integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.rankings import top_n_per_group
from casebook.schema import UNKNOWN_LABEL
from casebook.sources.outputs import JobOutputs
from casebook.warehouse.analytic import (
    rollup_casualties,
    denormalize_facts,
    flatten,
    aggregate_by_weapon,
)
from casebook.warehouse.audit import member_use, summarize_dimension_usage
from casebook.warehouse.keys import (
    find_orphaned_foreign_keys,
    find_duplicate_primary_keys,
)
from casebook.warehouse.star import (
    BRIDGE,
    FACTS,
    GROUP,
    LOCATION,
    TIME,
    WEAPON,
    read_exported_tables,
    run_sql,
)

# Pre-aggregate facts by day before joining the time dimension, so both join sides are small.
_BY_CALENDAR_MONTH = """
WITH days AS (
    SELECT id_tiempo, count(*) AS n, count_if(success = 1) AS n_success, sum(nkill) AS killed
    FROM {FACT_ATAQUES} GROUP BY id_tiempo
)
SELECT bigint(month(fecha)) AS month, sum(n) AS n, sum(n_success) AS n_success,
       coalesce(sum(killed), 0) AS killed, count(DISTINCT fecha) AS active_days
FROM days JOIN {TIEMPO} USING (id_tiempo)
WHERE fecha IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def extract_analytic_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the denormalized facts: one row per weapon, or one row if there is none."""
    outputs = JobOutputs.for_job(spark, "extract_analytic_table", output_dir)
    analytic_df = outputs.write(
        "analytic", flatten(read_exported_tables(spark, data_dir))
    )
    outputs.report("extract", rows=analytic_df.count())
    return analytic_df


def casualty_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incidents, casualties and damage by region, country and year, with subtotals."""
    return rollup_casualties(
        read_exported_tables(spark, data_dir, FACTS, LOCATION, TIME)
    )


def weapon_totals_through_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total incidents and deaths per weapon type, in full and weighted to avoid double counting."""
    return aggregate_by_weapon(
        read_exported_tables(spark, data_dir, FACTS, BRIDGE, WEAPON)
    )


def top_groups_per_country(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the most active known groups per country, with outcome counts and incident share."""
    counts = (
        denormalize_facts(
            read_exported_tables(spark, data_dir, FACTS, LOCATION, GROUP),
            "country_txt",
            "gname",
        )
        .filter(F.col("country_txt").isNotNull() & (F.col("gname") != UNKNOWN_LABEL))
        .groupBy("country_txt", "gname")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("success") == 1).alias("n_success"),
            F.count_if(F.col("success") == 0).alias("n_failed"),
        )
    )
    return top_n_per_group(counts, "country_txt", "gname", top_n)


def seasonal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents, deaths and days with incidents by calendar month across all years."""
    return run_sql(
        read_exported_tables(spark, data_dir, FACTS, TIME), _BY_CALENDAR_MONTH
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and report whether their rows are identical."""
    return find_duplicate_primary_keys(read_exported_tables(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the fact and bridge tables."""
    return find_orphaned_foreign_keys(read_exported_tables(spark, data_dir))


def dimension_member_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize unused, duplicate and most referenced members per dimension.

    Also writes the list of unused members.
    """
    outputs = JobOutputs.for_job(spark, "dimension_member_usage", output_dir)
    tables = read_exported_tables(spark, data_dir)
    usage_df = outputs.write("member_use", member_use(tables))
    outputs.write(
        "unused_members", usage_df.filter(F.col("n_rows") == 0).drop("n_rows")
    )
    return summarize_dimension_usage(tables, usage_df)
