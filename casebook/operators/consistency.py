"""Data quality checks for values that parse but are inconsistent with the rest of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.coordinates import (
    distance_km,
    is_valid_latitude,
    is_valid_longitude,
)
from casebook.functions.text import spelling_key, string_array_literal
from casebook.operators.joins import Lookup, join_lookups
from casebook.operators.profile import unpivot_columns
from casebook.operators.rankings import count_by
from casebook.schema import UNKNOWN_LABEL
from casebook.sources.scratch import pin

_CITY_KEY = ["country_txt", "provstate", "city"]


def find_spelling_variants(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Find values that differ from a more frequent one only in case, spacing or garbled accents.

    Frequency ties go to the shorter spelling, since padding and encoding errors add bytes.
    """
    n, value = F.col("n"), F.col("value")
    counts_df = count_by(unpivot_columns(df, names, "string"), "place", "value")
    spellings_df = pin(counts_df.withColumn("key", spelling_key(value))).filter(
        F.col("key") != ""
    )
    preferred = F.min(F.struct(-n, F.octet_length(value), value, n)).alias("best")
    variant_groups_df = spellings_df.groupBy("place", "key").agg(
        preferred, F.count("*").alias("n_spellings")
    )
    return (
        spellings_df.join(
            variant_groups_df.filter(F.col("n_spellings") > 1), ["place", "key"]
        )
        .filter(value != F.col("best.value"))
        .select(
            F.get(string_array_literal(names), "place").alias("column_name"),
            value.alias("variant"),
            "n",
            F.col("best.value").alias("preferred"),
            F.col("best.n").alias("n_preferred"),
        )
    )


def find_suspect_coordinates(incidents: DataFrame, max_km: float = 100) -> DataFrame:
    """Return incidents with implausible coordinates, along with their city's usual location.

    The usual location is the most frequently recorded one. ``problem`` is ``out_of_range``,
    ``half_missing`` if exactly one coordinate is 0, or ``far_from_city`` beyond ``max_km``.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    has_valid_coordinates = is_valid_latitude(latitude) & is_valid_longitude(longitude)
    known_city_df = incidents.filter(~F.col("city").isin("", UNKNOWN_LABEL))
    modal_location = F.min(
        F.when(has_valid_coordinates, F.struct(-F.col("n"), latitude, longitude))
    )
    city_locations_df = (
        count_by(known_city_df, *_CITY_KEY, "latitude", "longitude")
        .groupBy(*_CITY_KEY)
        .agg(
            *(
                modal_location[name].alias(f"usual_{name}")
                for name in ("latitude", "longitude")
            )
        )
    )
    distance = distance_km(
        latitude, longitude, F.col("usual_latitude"), F.col("usual_longitude")
    )
    problem = (
        F.when(
            (F.abs(latitude) > 90) | (F.abs(longitude) > 180), F.lit(["out_of_range"])
        )
        .when((latitude == 0) != (longitude == 0), F.lit(["half_missing"]))
        .when(F.col("distance_km") > max_km, F.lit(["far_from_city"]))
    )
    joined_df = join_lookups(incidents, Lookup(pin(city_locations_df), _CITY_KEY))
    with_distance_df = joined_df.withColumn(
        "distance_km", F.when(has_valid_coordinates, distance)
    )
    # Use explode to drop the valid rows; a filter would convert the coordinates many times.
    return with_distance_df.withColumn("problem", F.explode(problem))
