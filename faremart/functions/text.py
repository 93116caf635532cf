"""Trimming and case normalization. Fare rows trim only spaces; manually maintained lookups trim all whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    rlike,
    trim,
    upper,
)

_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing newline. Returns false for null."""
    return coalesce(rlike(text, lit(rf"\A(?:{pattern})\z")), lit(False))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def trim_to_null(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def normalize_airport_code(code: Column | str) -> Column:
    """Trim and uppercase an airport code for comparison and storage."""
    return upper(trim(code))


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a category label for case-insensitive, accent-sensitive comparison."""
    return lower(trim(label))
