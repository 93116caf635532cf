"""Measure distribution drift and offer changes between consecutive batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, least, lit, when

from faremart.operators.batches import build_batch_sequence, assign_batch_comparisons
from faremart.operators.joins import materialize_join_side
from faremart.operators.profiling import value_counts
from faremart.operators.running import with_running_aggregates, total
from faremart.schemas import FARE_COLUMN, OFFER_KEY
from faremart.sources.scratch import materialize

DRIFT_CATEGORICAL_COLUMNS = ("airline", "travel_class", "booking_source", "seasonality")
DRIFT_NUMERIC_COLUMNS = (FARE_COLUMN, "days_before_departure")

_COMPARISON_KEYS = ["batch_id", "column_name", "previous_batch_id"]

# Numeric values have at most two decimal places, so a band this wide holds up to 100,000 distinct values.
_BAND_WIDTH = 1000


def compute_distribution_drift(
    fares: DataFrame,
    categorical_columns: Sequence[str] = DRIFT_CATEGORICAL_COLUMNS,
    numeric_columns: Sequence[str] = DRIFT_NUMERIC_COLUMNS,
) -> DataFrame:
    """Compute the distance between each column's distribution in a batch and in the previous batch.

    Uses total variation distance for categorical columns and the Kolmogorov-Smirnov statistic for numeric ones.
    """
    batch_sequence = materialize_join_side(build_batch_sequence(fares))

    def compare_value_counts(columns: Sequence[str]) -> DataFrame:
        counts = assign_batch_comparisons(
            value_counts(fares, columns, ["batch_id"]), batch_sequence
        )
        return counts.groupBy("value", *_COMPARISON_KEYS).agg(
            F.sum(when(col("is_later"), col("count")).otherwise(0)).alias("later"),
            F.sum(when(~col("is_later"), col("count")).otherwise(0)).alias("earlier"),
        )

    def compute_distance(
        counts: DataFrame,
        later_column: str,
        earlier_column: str,
        agg_func: Callable[[Column], Column],
    ) -> DataFrame:
        with_totals = counts.join(
            batch_sequence.select("batch_id", "batch_rows", "previous_batch_rows"),
            "batch_id",
        )
        abs_diff = F.abs(
            col(later_column) / col("batch_rows")
            - col(earlier_column) / col("previous_batch_rows")
        )
        return with_totals.groupBy(*_COMPARISON_KEYS).agg(
            least(agg_func(abs_diff), lit(1.0)).alias("distance")
        )

    cumulative_counts = with_running_aggregates(
        materialize(compare_value_counts(numeric_columns)).withColumn(
            "band", floor(col("value").cast("double") / _BAND_WIDTH)
        ),
        group=_COMPARISON_KEYS,
        block=["band"],
        order=["value"],
        later_so_far=total(col("later")),
        earlier_so_far=total(col("earlier")),
    )
    total_variation = compute_distance(
        compare_value_counts(categorical_columns),
        "later",
        "earlier",
        lambda diff: F.sum(diff) / 2,
    )
    return total_variation.union(
        compute_distance(cumulative_counts, "later_so_far", "earlier_so_far", F.max)
    )


def compute_offer_changes(fares: DataFrame) -> DataFrame:
    """Count added, dropped and repriced offers per batch and airline, using each offer's lowest fare in the batch."""

    def min_fare_where(condition: Column) -> Column:
        return F.min(when(condition, col(FARE_COLUMN)))

    quotes = assign_batch_comparisons(
        fares.select("batch_id", *OFFER_KEY, FARE_COLUMN),
        materialize_join_side(build_batch_sequence(fares)),
    )
    offers = quotes.groupBy(*OFFER_KEY, "batch_id").agg(
        min_fare_where(col("is_later")).alias("fare"),
        min_fare_where(~col("is_later")).alias("earlier_fare"),
    )
    fare = col("fare")
    earlier_fare = col("earlier_fare")
    return offers.groupBy("batch_id", "airline").agg(
        count_if(earlier_fare.isNull()).alias("added"),
        count_if(fare.isNull()).alias("dropped"),
        count_if(fare > earlier_fare).alias("dearer"),
        count_if(fare < earlier_fare).alias("cheaper"),
        count_if(fare == earlier_fare).alias("unchanged"),
    )
