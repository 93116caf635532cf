"""Convert validated string columns into the typed and derived columns of the fact table.

Values that cannot be cast to their target type become null, as do any columns derived from them. Values are
never truncated: the storage check detects the null and reports the column.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, trim, when

from faremart.functions.numbers import rounded_ratio
from faremart.functions.text import (
    normalize_airport_code,
    normalize_label,
    trim_to_null,
)
from faremart.functions.times import parse_timestamp
from faremart.operators.lookups import Lookups
from faremart.operators.quarantine import filter_valid_rows
from faremart.operators.rules import row_rules
from faremart.schemas import (
    AMOUNT_COLUMNS,
    FARE_COLUMN,
    FIELDS,
    MONEY_TYPE,
    RAW_AMOUNT_COLUMNS,
    ROUTE_KEY,
    TYPED_SCHEMA,
)
from faremart.settings import DEFAULT_SETTINGS, Settings

# Amounts are parsed at this precision, then rounded to two decimal places.
WORKING_PRECISION = "decimal(20,10)"


def text_columns() -> dict[str, Column]:
    """Return trimmed string columns. Airport codes are uppercased; other columns keep their case."""
    names = [name for name in FIELDS if TYPED_SCHEMA.get(name) == "string"]
    return {
        name: normalize_airport_code(name) if name in ROUTE_KEY else trim(name)
        for name in names
    }


def time_columns(settings: Settings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """Parse departure and arrival as timestamps without a time zone."""
    return {
        f"{event}_at": parse_timestamp(
            col(f"{event}_datetime"), settings.time_pattern, settings.time_format
        )
        for event in ("departure", "arrival")
    }


def measure_columns() -> dict[str, Column]:
    """Cast the duration to four decimal places and the lead time to an integer (null unless formatted as one)."""
    return {
        name: col(name).try_cast(TYPED_SCHEMA[name])
        for name in ("duration_hrs", "days_before_departure")
    }


def exact_amounts() -> list[Column]:
    """Return the raw base, tax and total amounts at working precision."""
    return [col(name).try_cast(WORKING_PRECISION) for name in RAW_AMOUNT_COLUMNS]


def fare_gap() -> Column:
    """Return ``total - (base + tax)`` for a raw row, using the unrounded amounts."""
    base, tax, total = exact_amounts()
    return total - (base + tax)


def fare_columns(settings: Settings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """Return the fare amounts and the variance between the reported total and base plus tax.

    The computed total and the variance use the rounded amounts so that stored columns reconcile. The discrepancy
    flag and the percentage use the unrounded amounts so that rounding alone never sets the flag.
    """
    exact_base, exact_tax, _ = exact_amounts()
    base, tax, reported_total = (
        amount.try_cast(MONEY_TYPE) for amount in exact_amounts()
    )
    computed_total = (base + tax).try_cast(MONEY_TYPE)
    return {
        **dict(zip(AMOUNT_COLUMNS, (base, tax, reported_total))),
        "total_fare_computed_bdt": computed_total,
        "fare_variance_bdt": (reported_total - computed_total).try_cast(MONEY_TYPE),
        "has_fare_discrepancy": F.abs(fare_gap()) > lit(settings.fare_tolerance),
        "fare_variance_pct": _variance_percent(fare_gap(), exact_base + exact_tax),
    }


def _variance_percent(variance: Column, expected: Column) -> Column:
    # Skip the expensive exact division for variances below 0.0005%, which covers nearly every row.
    is_zero = (F.abs(variance) * 200_000 < expected) | (
        (expected <= 0) & variance.isNotNull()
    )
    percent = when(is_zero, 0).otherwise(rounded_ratio(variance * 100, expected, 3))
    return percent.try_cast(TYPED_SCHEMA["fare_variance_pct"])


def is_peak_season(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return true for any season other than the configured regular season."""
    return normalize_label("seasonality") != lower(lit(settings.regular_season))


def has_discrepancy(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Compute the discrepancy flag for stored rows, which only retain the rounded amounts."""
    variance = col(FARE_COLUMN) - col("base_fare_bdt") - col("tax_surcharge_bdt")
    return F.abs(variance) > lit(settings.fare_tolerance)


def with_flags(fares: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the discrepancy and peak season flags used by the marts to rows stored without derived columns."""
    return fares.withColumns(
        {
            "has_fare_discrepancy": has_discrepancy(settings),
            "is_peak_season": is_peak_season(settings),
        }
    )


def with_derived_columns(
    fares: DataFrame, lookups: Lookups, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add missing derived columns to stored rows, using the rounded amounts. Values that overflow become null."""
    computed_total = col("base_fare_bdt") + col("tax_surcharge_bdt")
    derived = {
        "total_fare_computed_bdt": computed_total.try_cast(MONEY_TYPE),
        "fare_variance_bdt": (col(FARE_COLUMN) - computed_total).try_cast(MONEY_TYPE),
        "has_fare_discrepancy": has_discrepancy(settings),
        "fare_variance_pct": _variance_percent(
            col(FARE_COLUMN) - computed_total, computed_total
        ),
        "is_peak_season": is_peak_season(settings),
    }
    if "stopover_count" not in fares.columns:
        fares = lookups.with_stopover_count(fares, lower(trim_to_null("stopovers")))
    return fares.withColumns(
        {name: value for name, value in derived.items() if name not in fares.columns}
    )


@cache
def _typed_columns(settings: Settings) -> list[Column | str]:
    derived = {
        **text_columns(),
        **time_columns(settings),
        **measure_columns(),
        **fare_columns(settings),
        "is_peak_season": is_peak_season(settings),
    }
    return [
        derived[name].alias(name) if name in derived else name for name in TYPED_SCHEMA
    ]


def to_typed_rows(
    valid_rows: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULT_SETTINGS,
    *extra: Column,
) -> DataFrame:
    """Select the 25 typed columns from validated rows, plus any ``extra`` expressions over the raw columns."""
    return lookups.with_stopover_count(valid_rows).select(
        *_typed_columns(settings), *extra
    )


def staged_rows(
    raw: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULT_SETTINGS,
    *extra: Column,
) -> DataFrame:
    """Validate raw rows and cast the valid ones to the typed schema, for callers without stored rejects."""
    return to_typed_rows(
        filter_valid_rows(raw, lookups, row_rules(settings)), lookups, settings, *extra
    )
