"""Header validation for fare files. Column names must match exactly but may appear in any order."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
)

from faremart.functions.csv import parse_header_names
from faremart.schemas import HEADER_TO_FIELD, REQUIRED_HEADERS


@cache
def _header_check_columns() -> dict[str, Column]:
    names = col("names")
    known_names = lit(list(HEADER_TO_FIELD))

    def tag_headers(problem: str, header_names: Column) -> Column:
        label = lit(problem).alias("problem")
        return transform(
            header_names, lambda name: struct(label, name.alias("header_name"))
        )

    duplicates = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )
    return {
        "problems": concat(
            tag_headers("missing", array_except(lit(list(REQUIRED_HEADERS)), names)),
            tag_headers("unmapped", array_except(names, known_names)),
            tag_headers("repeated", array_distinct(duplicates)),
        ),
        "positions": transform(
            known_names, lambda name: (array_position(names, name) - 1).cast("int")
        ),
    }


def check_headers(files: DataFrame) -> DataFrame:
    """Validate each file's ``header_line``, adding ``problems`` and ``positions`` columns.

    ``problems`` lists (problem, header_name) for missing, unmapped and duplicate names, and is empty for a valid
    header. ``positions`` holds the zero-based index of each of the 17 fields, or -1 if the header lacks it.
    """
    return (
        files.withColumn("names", parse_header_names(col("header_line")))
        .withColumns(_header_check_columns())
        .drop("names")
    )


def header_problems(files: DataFrame, key_col: str) -> DataFrame:
    """Return one row per file, problem and header name."""
    return check_headers(files).select(key_col, inline("problems"))
