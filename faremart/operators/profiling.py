"""Data profiling and lookup consistency checks that supplement the row-level validation rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    expr,
    length,
    lit,
    min_by,
    struct,
    trim,
    upper,
    when,
)

from faremart.functions.text import (
    is_blank,
    normalize_label,
    matches_fully,
    strip,
    trim_to_null,
)
from faremart.functions.times import MICROS_PER_SECOND, micros_between
from faremart.operators.lookups import get_airport_codes, get_allowed_labels
from faremart.schemas import CATEGORY_FIELDS, FIELDS, ROUTE_KEY, ROW_KEY
from faremart.settings import NUMBER_PATTERN

_SECONDS_PER_HOUR = 3600


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of each ``value`` in each of the given columns, using a single scan.

    Partial aggregation collapses hot keys before the shuffle, and downstream work runs once per distinct value.
    """
    unpivoted = df.unpivot(list(by), list(columns), "column_name", "value")
    return unpivoted.groupBy("value", "column_name", *by).count()


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def profile_columns(raw: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Profile each string column per batch: null, blank, padded, numeric and distinct counts, and max length."""
    value = col("value")
    return (
        value_counts(raw, columns, ["batch_id"])
        .groupBy("batch_id", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            _count_where(value.isNull()).alias("null_rows"),
            _count_where(trim(value) == "").alias("blank_rows"),
            _count_where(~is_blank(value) & (trim(value) != value)).alias(
                "padded_rows"
            ),
            _count_where(matches_fully(value, NUMBER_PATTERN)).alias("numeric_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def label_coverage(raw: DataFrame, allowed_values: DataFrame) -> DataFrame:
    """Return the row count and number of distinct spellings for every observed or allowed category label."""
    observed_labels = (
        value_counts(raw, CATEGORY_FIELDS, ["batch_id"])
        .filter(~is_blank("value"))
        .groupBy(
            col("column_name").alias("field_name"),
            normalize_label("value").alias("label"),
        )
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("value").alias("spellings"),
            F.min("batch_id").alias("first_batch_id"),
        )
    )
    allowed_labels = get_allowed_labels(allowed_values).withColumn(
        "is_listed", lit(True)
    )
    unmatched_defaults = {"is_listed": False, "row_count": 0, "spellings": 0}
    return allowed_labels.join(observed_labels, ["field_name", "label"], "full").fillna(
        unmatched_defaults
    )


def find_unknown_airports(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Return airport codes missing from the lookup table, with their source and destination row counts."""
    return (
        value_counts(raw, ROUTE_KEY)
        .groupBy(upper(trim_to_null("value")).alias("airport_code"))
        .agg(
            _count_where(col("column_name") == "source_code").alias("source_rows"),
            _count_where(col("column_name") == "destination_code").alias(
                "destination_rows"
            ),
        )
        .dropna()
        .join(get_airport_codes(airports), "airport_code", "left_anti")
    )


def check_airport_consistency(fares: DataFrame, raw_airports: DataFrame) -> DataFrame:
    """Compare the airport names and roles used in fares against the lookup table, per airport and role."""
    unpivot_expr = """stack(2, 'source', source_code, source_name, 'destination', destination_code, destination_name)
                   AS (airport_role, airport_code, airport_name)"""
    usage_counts = (
        fares.groupBy(*ROUTE_KEY, "source_name", "destination_name")
        .count()
        .selectExpr("count", unpivot_expr)
        .groupBy("airport_role", "airport_code", "airport_name")
        .agg(F.sum("count").alias("count"))
    )
    airport_lookup = raw_airports.select(
        upper(strip("airport_code")).alias("airport_code"),
        strip("airport_name").alias("airport_name"),
        expr(
            "stack(2, 'source', is_origin, 'destination', is_destination) AS (airport_role, flag)"
        ),
    )
    known_names = airport_lookup.select(
        "airport_code", "airport_name", lit(True).alias("name_listed")
    ).distinct()
    role_flags = airport_lookup.groupBy("airport_role", "airport_code").agg(
        bool_or(matches_fully(trim_to_null("flag"), "[+-]?0*[1-9][0-9]*")).alias(
            "role_allowed"
        )
    )
    return (
        usage_counts.join(known_names, ["airport_code", "airport_name"], "left")
        .groupBy("airport_role", "airport_code")
        .agg(
            F.sum("count").alias("bookings"),
            _count_where(col("name_listed").isNull()).alias("name_mismatches"),
            count("*").alias("spellings"),
            min_by("airport_name", struct(-col("count"), "airport_name")).alias(
                "usual_name"
            ),
        )
        .join(role_flags, ["airport_role", "airport_code"], "left")
        .fillna({"role_allowed": False})
    )


def find_duration_mismatches(
    fares: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Return rows whose duration does not match their timestamps. A whole-hour gap suggests a time zone shift."""
    reported_micros = (
        col("duration_hrs") * (_SECONDS_PER_HOUR * MICROS_PER_SECOND)
    ).cast("long")
    gap_micros = (
        micros_between(col("departure_at"), col("arrival_at")) - reported_micros
    )
    abs_gap_seconds = call_function(
        "div", F.abs(gap_micros) + MICROS_PER_SECOND // 2, lit(MICROS_PER_SECOND)
    )
    return fares.filter(abs_gap_seconds > tolerance_seconds).select(
        *ROW_KEY,
        *ROUTE_KEY,
        when(gap_micros < 0, -abs_gap_seconds)
        .otherwise(abs_gap_seconds)
        .alias("gap_seconds"),
        (
            (abs_gap_seconds + tolerance_seconds) % _SECONDS_PER_HOUR
            <= 2 * tolerance_seconds
        ).alias("looks_like_zone_shift"),
    )
