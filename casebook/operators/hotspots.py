"""Hotspot detection: connected components of adjacent grid cells with recurring incidents.

Incidents are aggregated per cell first, so every later step is bounded by the grid size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.coordinates import is_valid_latitude, is_valid_longitude
from casebook.operators.components import find_connected_components
from casebook.operators.joins import Lookup, join_lookups
from casebook.sources.scratch import pin


def find_dense_cells(
    incidents: DataFrame, cells_per_degree: int = 8, min_rows: int = 3
) -> DataFrame:
    """Return the grid cells with at least ``min_rows`` incidents. A coordinate of 0 means missing."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    y = F.when(is_valid_latitude(latitude), F.floor(latitude * cells_per_degree))
    x = F.when(is_valid_longitude(longitude), F.floor(longitude * cells_per_degree))
    # The count skips invalid coordinates. A filter would convert every coordinate repeatedly.
    return (
        incidents.select(y.alias("cell_y"), x.alias("cell_x"))
        .groupBy("cell_y", "cell_x")
        .agg(F.count(F.col("cell_y") + F.col("cell_x")).alias("n"))
        .filter(F.col("n") >= max(min_rows, 1))
    )


def _with_strips(cells: DataFrame) -> DataFrame:
    """Add ``strip``, the first cell of the contiguous west-to-east run that contains each cell."""
    x = F.col("cell_x")
    row_window = Window.partitionBy("cell_y").orderBy("cell_x")
    starts = cells.withColumn(
        "start", F.when(~F.lag(x).over(row_window).eqNullSafe(x - 1), x)
    )
    strip = F.struct(
        F.col("cell_y").alias("y"), F.max("start").over(row_window).alias("x")
    )
    return starts.select(*cells.columns, strip.alias("strip"))


def connect_cells(cells: DataFrame) -> DataFrame:
    """Label each cell with its hotspot's minimum cell, cell count and row count.

    Cells are adjacent if they share a side or corner. Adjacent cells in a grid row are merged into
    strips first, so the connected components search only needs edges between neighbouring rows.
    """
    strips = pin(_with_strips(cells))
    x = F.col("cell_x")
    northern_neighbours = strips.select(
        (F.col("cell_y") + 1).alias("cell_y"),
        F.explode(F.sequence(x - 1, x + 1)).alias("cell_x"),
        F.col("strip").alias("southern_strip"),
    )
    edges = strips.join(northern_neighbours, ["cell_y", "cell_x"]).select(
        "strip", "southern_strip"
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "strip")
    hotspot = F.coalesce("root", "strip")
    hotspot_coords = hotspot["y"].alias("hotspot_y"), hotspot["x"].alias("hotspot_x")
    labelled_cells = pin(
        strips.join(roots, "strip", "left").select(*cells.columns, *hotspot_coords)
    )
    hotspot_key = ["hotspot_y", "hotspot_x"]
    totals = labelled_cells.groupBy(*hotspot_key).agg(
        F.count("*").alias("hotspot_cells"), F.sum("n").alias("hotspot_rows")
    )
    return join_lookups(labelled_cells, Lookup(pin(totals), hotspot_key)).select(
        *cells.columns, *totals.columns
    )
