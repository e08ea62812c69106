"""String helpers for identifiers, empty checks, normalisation, labels and name arrays."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from casebook.schema import FAILURE_LABEL, SUCCESS_LABEL


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, unless it is a plain ASCII identifier."""
    return (
        name
        if name.isidentifier() and name.isascii()
        else f"`{name.replace('`', '``')}`"
    )


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col(quote_identifier(name))


def is_non_empty(text: Column) -> Column:
    """Check that a string is neither null nor ``''``. Does not trim, and never returns null."""
    return text.isNotNull() & (text != "")


def spelling_key(text: Column) -> Column:
    """Normalise a name for matching: repair mojibake, collapse whitespace, trim and lowercase.

    Mojibake arises when UTF-8 is decoded as Latin-1. A string whose Latin-1 bytes are valid UTF-8
    is assumed to be affected, and is decoded again as UTF-8.
    """
    latin1_bytes = F.when(
        text.rlike(r"\A[\x00-\xff]*+\z"), F.encode(text, "ISO-8859-1")
    )
    repaired = F.coalesce(F.try_validate_utf8(latin1_bytes.cast("string")), text)
    return F.lower(F.trim(F.regexp_replace(repaired, r"\s++", " ")))


def outcome_label(success: Column) -> Column:
    """Map 1 to the success label, 0 to the failure label and any other value to null."""
    return F.when(success == 1, SUCCESS_LABEL).when(success == 0, FAILURE_LABEL)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type when empty."""
    return F.array(*(F.lit(value) for value in values)).cast("array<string>")


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, sorted by code point."""
    names = [F.when(conditions[name], name) for name in sorted(conditions)]
    return F.array_compact(F.array(*names).cast("array<string>"))
