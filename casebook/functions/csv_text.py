"""Regex-based parsing of CSV text into records and fields.

Spark's CSV reader maps all files to one positional schema and pads or truncates records to fit it.
Ingestion needs to map each file by its own header and to know each record's actual field count, so
the text is parsed with regular expressions instead. All quantifiers are possessive, which keeps
matching time linear and stack depth constant for fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TAIL = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED = f'"{_QUOTED_TAIL}"'
_FIELD = f"(?:{_QUOTED})?+[^,]*+"
# A quote opens a quoted field only at the start of a field, and only if a later quote closes it.
# Any other quote is a literal character.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
# Matches a record and its line terminator, provided that all of its quoted fields are closed.
_TERMINATED_RECORD = rf'(?:[^"\n]++|(?<![^,\n]){_QUOTED}|(?<=[^,\n])")*+\n'
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def file_text(content: Column, encoding: str) -> Column:
    """Decode a whole file, stripping any byte-order mark and appending a trailing newline."""
    n = len(_BYTE_ORDER_MARK)
    start = F.when(
        F.substring(content, 1, n) == F.lit(_BYTE_ORDER_MARK), n + 1
    ).otherwise(1)
    return F.concat(F.decode(F.substr(content, start), encoding), F.lit("\n"))


def split_records(text: Column) -> Column:
    """Split CSV text into records without line terminators, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first CSV record, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but leaving them otherwise unchanged."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def ends_in_quotes(lines: Column, starts_in_quotes: bool) -> Column:
    """Check whether a chunk of newline-terminated lines ends inside a quoted field."""
    open_field = f'{_QUOTED_TAIL}"' if starts_in_quotes else ""
    return ~lines.rlike(rf"\A{open_field}(?:{_TERMINATED_RECORD})*+\z")


def has_closing_quote(lines: Column) -> Column:
    """Check whether lines that start inside a quoted field contain its closing quote."""
    return lines.rlike(rf'\A{_QUOTED_TAIL}"')


def record_continuation(lines: Column) -> Column:
    """Return the rest of the record for lines starting in a quoted field; null if unterminated."""
    return F.regexp_substr(lines, F.lit(rf'\A{_QUOTED_TAIL}"{_TERMINATED_RECORD}'))


def field_indices(header: Column, names: Column) -> Column:
    """Return each name's header index: the last if duplicated, out of bounds if missing."""
    return F.transform(
        names,
        lambda name: F.size(header)
        - F.array_position(F.reverse(header), name).cast("int"),
    )
