"""Analytic queries over the star schema: the denormalized table and its aggregates."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.numbers import finite_or_null
from casebook.operators.joins import Lookup, join_lookups
from casebook.schema import MEASURES
from casebook.sources.scratch import pin
from casebook.warehouse.dimensions import DIMENSION_JOIN_ORDER
from casebook.warehouse.star import (
    ATTRIBUTES,
    BRIDGE,
    FACTS,
    INCIDENT_COLUMN_MAP,
    LOCATION,
    WEAPON,
    StarSchema,
    Table,
)


def _build_dimension_lookup(
    star: StarSchema, dimension: Table, attributes: Sequence[str]
) -> Lookup:
    return Lookup(star[dimension].select(dimension.id, *attributes), [dimension.id])


def _build_lookups(star: StarSchema, attributes: Collection[str]) -> list[Lookup]:
    """Build a lookup for each fact dimension with a requested attribute, widest dimension last."""
    return [
        _build_dimension_lookup(star, dimension, selected_cols)
        for dimension in reversed(DIMENSION_JOIN_ORDER)
        if (
            selected_cols := [
                name for name in dimension.attributes if name in attributes
            ]
        )
    ]


def denormalize_facts(star: StarSchema, *attributes: str) -> DataFrame:
    """Join the given attributes onto every fact row, reading only the dimension columns needed."""
    return join_lookups(star[FACTS], *_build_lookups(star, attributes))


def flatten(star: StarSchema, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Build the analytic table: one row per fact and weapon, or one row if a fact has no weapon.

    Rows are not deduplicated, and null or orphaned foreign keys yield null attributes. Passing
    only the required ``attributes`` keeps more dimensions small enough to broadcast.
    """
    weapon_cols = [name for name in WEAPON.attributes if name in attributes]
    weapons_df = join_lookups(
        star[BRIDGE], _build_dimension_lookup(star, WEAPON, weapon_cols)
    ).drop(WEAPON.id)
    # Join weapons last: they can fan out a fact into many rows, which would skew every later join.
    lookups = [
        *_build_lookups(star, attributes),
        Lookup(weapons_df, [FACTS.id], unique=False),
    ]
    joined_df = join_lookups(star[FACTS], *lookups)
    return joined_df.select(FACTS.id, *MEASURES, *attributes).withColumnsRenamed(
        INCIDENT_COLUMN_MAP
    )


def rollup_casualties(star: StarSchema) -> DataFrame:
    """Roll up fact counts, casualties and damage by region, country and year, with subtotals."""
    rollup_cols = ["region_txt", "country_txt", "iyear"]
    damage = finite_or_null(F.col("propvalue"))
    metrics = {
        "n_facts": F.lit(1),
        "n_success": F.when(F.col("success") == 1, 1).otherwise(0),
        "killed": F.coalesce("nkill", F.lit(0)),
        "wounded": F.coalesce("nwound", F.lit(0)),
        # Unknown damage is stored as -99.
        "damage": F.when(damage > 0, damage).otherwise(0.0),
    }
    # Pre-aggregate at the finest grain so the rollup does not replicate each fact once per level.
    preaggregated_df = (
        denormalize_facts(star, "region_txt", "country_txt", "fecha")
        .withColumn("iyear", F.year("fecha").cast("bigint"))
        .groupBy(*rollup_cols)
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    )
    depth = (
        (len(rollup_cols) - F.bit_count(F.grouping_id())).cast("bigint").alias("depth")
    )
    totals_df = preaggregated_df.rollup(*rollup_cols).agg(
        depth, *(F.sum(name).alias(name) for name in metrics)
    )
    return totals_df.select("depth", *rollup_cols, *metrics)


def aggregate_by_weapon(star: StarSchema) -> DataFrame:
    """Sum incidents and deaths per weapon type, in full and split across each incident's types."""
    deaths = F.coalesce(F.max("nkill"), F.lit(0)).alias("deaths")
    incidents_df = star[FACTS].groupBy(FACTS.id).agg(deaths)
    # collect_set is bounded by the number of weapon types, even with duplicate bridge rows.
    weapon_types_df = (
        join_lookups(
            star[BRIDGE], _build_dimension_lookup(star, WEAPON, ["weaptype1_txt"])
        )
        .groupBy(FACTS.id)
        .agg(F.collect_set("weaptype1_txt").alias("types"))
    )
    n_types = F.greatest(F.size("types"), F.lit(1)).alias("n_types")
    return (
        incidents_df.join(weapon_types_df, FACTS.id, "left")
        .select("deaths", n_types, F.explode_outer("types").alias("weaptype1_txt"))
        .groupBy("weaptype1_txt")
        .agg(
            F.count("*").alias("n_incidents"),
            F.sum("deaths").alias("killed"),
            F.sum(1 / F.col("n_types")).alias("shared_incidents"),
            F.sum(F.col("deaths") / F.col("n_types")).alias("shared_killed"),
        )
    )


def with_region(df: DataFrame, star: StarSchema) -> DataFrame:
    """Add the ``region_txt`` of each row's fact. Duplicate facts use their smallest location id."""
    locations_df = (
        star[FACTS].groupBy(FACTS.id).agg(F.min(LOCATION.id).alias(LOCATION.id))
    )
    regions_df = join_lookups(
        pin(locations_df), _build_dimension_lookup(star, LOCATION, ["region_txt"])
    ).drop(LOCATION.id)
    return join_lookups(df, Lookup(pin(regions_df), [FACTS.id]))
