"""Exact decimal arithmetic. Monetary values are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

from faremart.functions.text import matches_fully
from faremart.schemas import MONEY_TYPE


def parse_smallint(text: Column) -> Column:
    """Parse optionally signed digits as a smallint. Returns null for any other input or on 16-bit overflow."""
    return when(matches_fully(text, "[+-]?[0-9]+"), text.try_cast("smallint"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide a decimal and round once, half away from zero, to ``scale`` decimal places (at most six).

    Spark rounds decimal division and ``avg`` to as few as six places, so rounding the result again can
    introduce a double-rounding error. Subtracting the remainder first makes the division exact.
    """
    multiplier = 10 ** (scale + 1)
    scaled = numerator * multiplier
    truncated = (scaled - scaled % denominator) / denominator
    return F.round(truncated, -1) / multiplier


def mean_amount(total: Column, row_count: Column) -> Column:
    """Compute the mean amount from an exact sum and a row count."""
    return rounded_ratio(total, row_count, 2).cast(MONEY_TYPE)


def count_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the ratio of two counts as an exactly rounded decimal."""
    return rounded_ratio(numerator.cast("decimal(20,0)"), denominator, scale)


def premium_pct(
    total: Column, count: Column, base_total: Column, base_count: Column
) -> Column:
    """Return the percentage by which an unrounded mean exceeds the base mean, or 0 if the base is null or zero."""
    base = base_total * count
    return when(
        base_total != 0, rounded_ratio((total * base_count - base) * 100, base, 3)
    ).otherwise(0)


def cast_or_fail(value: Column, data_type: str, name: str) -> Column:
    """Cast a non-null number, failing the job on overflow regardless of ANSI mode."""
    overflow_error = raise_error(
        concat(lit(f"{name} does not fit {data_type}: "), value.cast("string"))
    )
    return coalesce(value.try_cast(data_type), overflow_error).alias(name)
