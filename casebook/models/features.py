"""The feature table: its predictor and target columns, and their numeric encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.dates import incident_date
from casebook.functions.numbers import parse_digits
from casebook.operators.dictionaries import encode, fit_dictionaries
from casebook.schema import DETAIL_COLUMNS, EVENT_ID, MEASURES
from casebook.sources.outputs import JobOutputs
from casebook.warehouse.analytic import flatten
from casebook.warehouse.star import ATTRIBUTES, INCIDENT_COLUMN_MAP, StarSchema

OUTCOME = "success"
TARGET_TYPE = "targtype1_txt"

MODEL_ATTRIBUTES = tuple(
    c for c in ATTRIBUTES if INCIDENT_COLUMN_MAP.get(c, c) not in DETAIL_COLUMNS
)
MODEL_COLUMNS = (EVENT_ID, *MEASURES, *MODEL_ATTRIBUTES)
CODED_COLUMNS = tuple(name for name in MODEL_ATTRIBUTES if name != "suicide")
PREDICTORS = tuple(name for name in MODEL_COLUMNS if name not in (OUTCOME, TARGET_TYPE))


def features_from_incidents(
    incidents: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Select ``passthrough_cols``, then the unencoded model columns, from cleaned incidents."""
    conversions = {
        EVENT_ID: parse_digits(F.col(EVENT_ID)),
        "suicide": parse_digits(F.col("suicide")),
        "fecha": incident_date(),
    }
    model_cols = (
        conversions.get(name, F.col(name)).alias(name) for name in MODEL_COLUMNS
    )
    return incidents.select(*passthrough_cols, *model_cols)


def features_from_warehouse(star: StarSchema) -> DataFrame:
    """Flatten the star schema into the unencoded model columns."""
    return flatten(star, MODEL_ATTRIBUTES)


def encode_and_write(
    features_df: DataFrame, outputs: JobOutputs
) -> tuple[DataFrame, DataFrame]:
    """Encode a feature table, then write and return the ``encoded`` and ``dictionaries`` tables.

    The input is materialised first, so its joins and conversions are not recomputed on each pass.
    """
    stored_df = outputs.write("model_columns", features_df)
    dictionaries = outputs.write(
        "dictionaries", fit_dictionaries(stored_df, CODED_COLUMNS)
    )
    return (
        outputs.write("encoded", encode(stored_df, dictionaries, CODED_COLUMNS)),
        dictionaries,
    )


def get_fill_values(predictors: Sequence[str]) -> dict[str, float]:
    """Return the fill value for each predictor, since Spark's trees do not accept nulls.

    Measures are filled with 0, as in cleaning. Codes, keys and flags are filled with -1, which is
    below every valid value, so a single split can isolate the missing ones.
    """
    return {name: 0.0 if name in MEASURES else -1.0 for name in predictors}
