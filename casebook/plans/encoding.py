"""Jobs that fit and extend category dictionaries and use them to encode and decode columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.models.features import (
    TARGET_TYPE,
    features_from_warehouse,
    encode_and_write,
)
from casebook.operators.columns import string_columns
from casebook.operators.dictionaries import (
    decode_columns,
    encode,
    fit_dictionaries,
    listing,
    build_new_entries,
)
from casebook.operators.versions import (
    UPDATE_ID,
    deduplicate_updates,
    without_withdrawals,
)
from casebook.plans.inputs import fingerprint_feed, read_clean_incidents, read_updates
from casebook.schema import ROW_ID, TEXT_COLUMNS
from casebook.sources.outputs import JobOutputs
from casebook.warehouse.analytic import denormalize_facts
from casebook.warehouse.star import FACTS, TARGET, read_exported_tables

# Categorical columns to encode in incoming updates.
DELIVERY_CATEGORIES = (
    "country_txt",
    "city",
    "gname",
    "attacktype1_txt",
    "targtype1_txt",
    "target1",
    "weaptype1_txt",
)


def _read_update_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = without_withdrawals(read_updates(spark, data_dir))
    return updates.select(UPDATE_ID, *DELIVERY_CATEGORIES)


def extend_dictionaries(
    outputs: JobOutputs, df: DataFrame, names: Sequence[str], edition: str
) -> DataFrame:
    """Append unseen values from ``df`` as a new ``edition`` partition and return all entries.

    Committed editions are immutable, so codes that models rely on cannot change. Only committed
    editions are read, so an interrupted write leaves no gap in the codes.
    """
    schema = "column_name string, category string, code bigint, edition string"

    def read_committed_entries() -> DataFrame:
        is_committed = F.col("edition").isin(sorted(outputs.progress.finished()))
        return outputs.read("dictionaries", schema).filter(is_committed)

    def write_edition() -> None:
        outputs.write(
            f"dictionaries/edition={edition}",
            build_new_entries(read_committed_entries(), df, names),
        )

    outputs.progress.once(edition, write_edition)
    return read_committed_entries()


def fit_category_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a dictionary per clean text column, with 0-based codes in value order."""
    outputs = JobOutputs.for_job(spark, "fit_category_dictionaries", output_dir)
    incidents = read_clean_incidents(spark, data_dir)
    columns = string_columns(incidents, exclude=[ROW_ID])
    return outputs.write("dictionaries", fit_dictionaries(incidents, columns))


def encode_with_saved_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each update with the clean table's dictionaries and count unseen values."""
    outputs = JobOutputs.for_job(spark, "encode_with_saved_dictionaries", output_dir)
    dictionaries = fit_dictionaries(
        read_clean_incidents(spark, data_dir), DELIVERY_CATEGORIES
    )
    saved_dictionaries = outputs.write("dictionaries", dictionaries)
    updates = _read_update_categories(spark, data_dir)
    return deduplicate_updates(
        encode(updates, saved_dictionaries, count_unseen_as="n_unseen")
    )


def extend_category_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the clean table's dictionaries, assigning the next free codes to new feed values."""
    outputs = JobOutputs.for_job(spark, "extend_category_dictionaries", output_dir)
    extend_dictionaries(
        outputs, read_clean_incidents(spark, data_dir), DELIVERY_CATEGORIES, "start"
    )
    edition = f"feed-{fingerprint_feed(spark, data_dir)}"
    updates = _read_update_categories(spark, data_dir)
    entries = extend_dictionaries(outputs, updates, DELIVERY_CATEGORIES, edition)
    return entries.withColumn("is_new", F.col("edition") != "start").drop("edition")


def decode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode and write the clean text columns, then decode them. Blanks become ``Unknown``."""
    outputs = JobOutputs.for_job(spark, "decode_categories", output_dir)
    text_df = read_clean_incidents(spark, data_dir).select(ROW_ID, *TEXT_COLUMNS)
    dictionaries = outputs.write(
        "dictionaries", fit_dictionaries(text_df, TEXT_COLUMNS)
    )
    encoded = outputs.write("encoded", encode(text_df, dictionaries, TEXT_COLUMNS))
    return decode_columns(encoded, dictionaries, TEXT_COLUMNS)


def prepare_model_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the warehouse's 12-column numeric feature table, saving its dictionaries."""
    outputs = JobOutputs.for_job(spark, "prepare_model_table", output_dir)
    encoded, dictionaries = encode_and_write(
        features_from_warehouse(read_exported_tables(spark, data_dir)), outputs
    )
    outputs.write("target_type_codes", listing(dictionaries, TARGET_TYPE))
    return encoded


def target_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table from the feature table's target codes to target types."""
    facts = denormalize_facts(
        read_exported_tables(spark, data_dir, FACTS, TARGET), TARGET_TYPE
    )
    return listing(fit_dictionaries(facts, [TARGET_TYPE]), TARGET_TYPE)
