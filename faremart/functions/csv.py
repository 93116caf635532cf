"""CSV parsing for string columns: comma-delimited, double-quoted, with no backslash escapes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_csv,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# A field is quoted only if it starts with a quote; in an unquoted field, quotes are literal text.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'

# Spark's CSV parser fails on records with more fields than this, and treats this character as a line terminator.
_PARSER_MAX_FIELDS = 20_480
_PARSER_LINE_END = chr(0xFFFF)


def is_parsable(record: Column) -> Column:
    """Check that ``parse_leading_fields`` and ``parse_all_fields`` agree on the record. They differ on stray quotes."""
    field_pattern = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
    has_valid_quoting = ~record.contains('"') | record.rlike(
        rf"\A{field_pattern}(?:,{field_pattern})*+\r?\z"
    )
    return (
        (octet_length(record) < _PARSER_MAX_FIELDS)
        & ~record.contains(_PARSER_LINE_END)
        & has_valid_quoting
    )


def parse_leading_fields(record: Column, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields into a struct with Spark's CSV parser. Empty or missing fields are null."""
    return from_csv(
        record,
        ", ".join(f"field_{i} string" for i in range(num_fields)),
        {"escape": '"'},
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    return regexp_extract_all(
        concat(lit(","), record), lit(f",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)")
    )


def parse_all_fields(record: Column) -> Column:
    """Parse all fields into an array. Handles any record, but is slower than ``parse_leading_fields``."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "$1"),
            lit('""'),
            lit('"'),
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    return transform(split_raw_fields(record), unquote)


def parse_header_names(header: Column) -> Column:
    """Parse any number of column names from a header record. A null or empty header yields an empty array."""
    return when(header != "", parse_all_fields(header)).otherwise(array())
