"""Approximate aggregations using fixed-size sketches. Each takes one scan and shuffles only the sketches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from faremart.schemas import FARE_COLUMN, FIELDS, OFFER_KEY

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000

# With this many counters, the error in a value's count is less than 0.1% of the row count.
_MAX_TRACKED_VALUES = 3000

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 1024


def _sketch_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_sketch: Callable[[Column], Column],
    merge_expr: Column,
) -> DataFrame:
    """Return one row per ``column_name`` with its total row count, non-null row count and merged sketch."""
    sketches = [
        struct(lit(name), count(name), build_sketch(col(name))) for name in columns
    ]
    merge_groups = df.withColumn(
        "_group", spark_partition_id() % _MERGE_GROUPS
    ).groupBy("_group")
    return (
        merge_groups.agg(count("*").alias("rows"), array(*sketches).alias("summaries"))
        .select("rows", inline("summaries").alias("column_name", "filled", "summary"))
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("all_rows"),
            F.sum("filled").alias("filled_rows"),
            merge_expr.alias("summary"),
        )
    )


def estimate_column_cardinality(
    df: DataFrame, columns: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column."""

    def build_hll_sketch(column: Column) -> Column:
        # Hash the values first because the sketch skips empty strings, which must be counted here.
        return hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _REGISTER_BITS
        )

    # Append an all-null row so that empty input still yields one row per column. It does not affect the counts.
    padded = df.select(*columns).unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
    merged = _sketch_columns(
        padded, columns, build_hll_sketch, hll_union_agg("summary")
    )
    return merged.select(
        "column_name",
        "filled_rows",
        hll_sketch_estimate("summary").alias("distinct_estimate"),
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str] = FIELDS, min_share: float = 0.0075
) -> DataFrame:
    """Return values whose estimated row share exceeds ``min_share``: by default all above 1% and none below 0.5%."""

    def build_top_k_sketch(column: Column) -> Column:
        return call_function(
            "approx_top_k_accumulate", column, lit(_MAX_TRACKED_VALUES)
        )

    # At most 1 / min_share values can exceed the threshold; fetch twice as many to allow for estimation error.
    top_k = expr(f"approx_top_k_estimate(summary, {int(2 / min_share)})")
    return (
        _sketch_columns(
            df,
            columns,
            build_top_k_sketch,
            expr(f"approx_top_k_combine(summary, {_MAX_TRACKED_VALUES})"),
        )
        .select(
            "column_name", "all_rows", inline(top_k).alias("raw_value", "rows_estimate")
        )
        .filter(
            col("raw_value").isNotNull()
            & (col("rows_estimate") > col("all_rows") * min_share)
        )
        .drop("all_rows")
    )


def estimate_fare_quantiles(
    fares: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate fare quantiles per airline. Each result is an observed fare, with no interpolation."""
    quantiles = percentile_approx(
        FARE_COLUMN, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    airline_quantiles = fares.groupBy("airline").agg(
        count("*").alias("bookings"),
        map_from_arrays(lit(list(percents)), quantiles).alias("quantiles"),
    )
    exploded = airline_quantiles.select(
        "*", explode("quantiles").alias("quantile_pct", "fare_bdt")
    )
    return exploded.select("airline", "quantile_pct", "bookings", "fare_bdt")


def offer_sketches(fares: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct offers per airline and batch."""
    sketch = hll_sketch_agg(xxhash64(*OFFER_KEY), _REGISTER_BITS)
    return fares.groupBy("airline", "batch_id").agg(
        count("*").alias("bookings"), sketch.alias("offers")
    )


def estimate_offers_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate each airline's per-batch and cumulative distinct offer counts using only the sketches."""
    cumulative_window = Window.partitionBy("airline").orderBy("batch_id")
    return sketches.select(
        "airline",
        "batch_id",
        "bookings",
        hll_sketch_estimate("offers").alias("offers_estimate"),
        hll_sketch_estimate(hll_union_agg("offers").over(cumulative_window)).alias(
            "offers_to_date_estimate"
        ),
    )
