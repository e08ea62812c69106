"""Read JSON Lines exports of a document collection into one string column per field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.text import string_array_literal
from casebook.schema import ROW_ID
from casebook.sources.landing import (
    parse_file_id,
    collect_field_names,
    record_status,
    sanitize_column_names,
)

JSON_LINES_GLOB = "*.jsonl"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "casebook: end of line"
_DECIMAL_MARKER = "casebook: number "
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_DECIMAL_PATTERN = (
    r"-?+(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?=\s*+[,\]}])"
)
_NEXT_DECIMAL_PATTERN = rf'\G((?:{_STRING_PATTERN}|[\s,:\[]++|(?!{_DECIMAL_PATTERN})[^"\s,:\[]++)*+)({_DECIMAL_PATTERN})'


def _mark_decimals(line: Column) -> Column:
    """Encode decimals as prefixed strings, since ``from_json`` would round them to doubles."""
    marked = F.regexp_replace(line, _NEXT_DECIMAL_PATTERN, f'$1"{_DECIMAL_MARKER}$2"')
    return F.when(line.rlike(rf"[\s,:\[]{_DECIMAL_PATTERN}"), marked).otherwise(line)


def _unmark_decimals(text: Column) -> Column:
    restored = F.regexp_replace(text, f'"?{_DECIMAL_MARKER}([-+.0-9eE]++)"?', "$1")
    return F.when(text.contains(_DECIMAL_MARKER), restored).otherwise(text)


def _parse_json_fields(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a ``members`` string map, or null unless it is exactly one object."""
    # from_json stops after the first value, so it would accept a document followed by a truncated
    # one. To detect this, wrap the line in an array and require the sentinel as the next element.
    suffix = F.lit(f',{{"{_END_SENTINEL}": null}}]')
    wrapped = F.concat(F.lit("["), _mark_decimals(F.col("line")), suffix)
    objects = F.from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    is_single_object = F.map_contains_key(F.get("objects", 1), _END_SENTINEL)
    members = F.when(is_single_object, F.get("objects", 0)).alias("members")
    return lines_df.withColumn("objects", objects).select(*lines_df.columns, members)


def _extract_id(raw_id: Column) -> Column:
    """Return the ID if it is a string, its ``$oid`` if it is an object, and null otherwise."""
    as_string = F.when(F.schema_of_variant(raw_id) == "STRING", raw_id.cast("string"))
    return as_string.otherwise(F.try_variant_get(raw_id, "$['$oid']", "string"))


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the non-blank lines of a directory's ``*.jsonl`` files, splitting large files."""
    lines_df = spark.read.text(input_dir, lineSep="\n", pathGlobFilter=JSON_LINES_GLOB)
    return lines_df.filter(F.col("value").rlike(r"\S")).select(
        "_metadata.file_name", F.make_valid_utf8("value").alias("line")
    )


def flatten_documents(lines_df: DataFrame) -> DataFrame:
    """Flatten documents into string columns for :class:`~casebook.sources.landing.LandingTable`.

    An initial scan collects the field names of all documents, so rare fields are included. Strings
    are decoded and other values are kept as JSON text, with numbers in their original format. A
    line that is not exactly one complete object is quarantined.
    """
    parsed_df = _parse_json_fields(lines_df)
    field_names = [
        name
        for name in collect_field_names(parsed_df, F.map_keys("members"))
        if name != ROW_ID
    ]

    def get_field_value(name: Column) -> Column:
        return F.get("texts", F.array_position("keys", name).cast("int") - 1)

    documents_df = parsed_df.withColumns(
        {
            "id": F.from_json("line", f"{ROW_ID} variant", _STRICT_JSON_OPTIONS)[
                ROW_ID
            ],
            # Reverse the entries so that a duplicate key resolves to its last occurrence.
            "keys": F.reverse(F.map_keys("members")),
            "texts": F.transform(F.reverse(F.map_values("members")), _unmark_decimals),
        }
    ).withColumn(
        "fields", F.transform(string_array_literal(field_names), get_field_value)
    )
    is_valid = F.col("members").isNotNull()
    return documents_df.select(
        parse_file_id(F.col("file_name")).alias("file_id"),
        "file_name",
        _extract_id(F.col("id")).alias(ROW_ID),
        *(
            F.get("fields", i).alias(name)
            for i, name in enumerate(sanitize_column_names(field_names))
        ),
        F.when(~is_valid, F.col("line")).alias("raw_record"),
        record_status(is_valid),
    )
