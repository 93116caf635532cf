"""Predict a row's travel class from its fare relative to that of an average seat on the same flight."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    lower,
    nullif,
    sequence,
    struct,
    var_pop,
    when,
)

from faremart.models.fares import train_fare_model, with_expected_fare
from faremart.operators.joins import join_summary
from faremart.operators.quarantine import filter_valid_rows
from faremart.operators.rules import row_rules
from faremart.operators.staging import to_typed_rows
from faremart.schemas import FARE_COLUMN, ROW_KEY
from faremart.sources.lookups import read_raw_with_lookups
from faremart.sources.tables import read_table

# Reject reasons that a predicted class may help to repair. Rows that fail any other rule are excluded.
_REPAIRABLE_REASONS = ("MISSING_REQUIRED", "UNKNOWN_CATEGORY")

# Premiums are bucketed into 1% bands, which cover the ratio of any two fares that can be stored.
_BAND_WIDTH = 0.01
_MAX_BAND = 3000
_MISSING_FARE_BAND = _MAX_BAND + 1

# Variance floor that prevents overconfidence in a class whose few rows happen to have similar premiums.
_MIN_VARIANCE = 0.01


def _with_premium(model: PipelineModel | None, fares: DataFrame) -> DataFrame:
    """Add ``stated_class`` and ``premium``, the log ratio of the fare to the one predicted with the class masked."""
    unlabelled = fares.withColumns(
        {"stated_class": lower("travel_class"), "travel_class": expr("string(NULL)")}
    )
    return with_expected_fare(model, unlabelled).withColumn(
        "premium", log(FARE_COLUMN) - log("predicted_fare_bdt")
    )


def _predict_class_per_band(history: DataFrame) -> DataFrame:
    """Predict each ``band``'s class with Gaussian naive Bayes, falling back to the most frequent class."""
    class_stats = history.groupBy("stated_class").agg(
        count("*").alias("bookings"),
        avg("premium").alias("mean"),
        greatest(var_pop("premium"), lit(_MIN_VARIANCE)).alias("variance"),
    )
    band = col("band")
    deviance = (band * _BAND_WIDTH - col("mean")) ** 2 / col("variance") + log(
        "variance"
    )
    score = when(band != _MISSING_FARE_BAND, log("bookings") - deviance / 2)
    return (
        class_stats.withColumn(
            "band", explode(sequence(lit(-_MAX_BAND), lit(_MISSING_FARE_BAND)))
        )
        .groupBy("band")
        .agg(
            F.max(struct(score, "bookings", "stated_class"))["stated_class"].alias(
                "predicted_class"
            )
        )
    )


def predict_travel_classes(history: DataFrame, typed_rows: DataFrame) -> DataFrame:
    """Train on ``history`` and return each row's ``stated_class`` with a ``predicted_class`` that ignores it."""
    model = train_fare_model(history)
    band = coalesce(
        F.round(col("premium") / _BAND_WIDTH).cast("int"), lit(_MISSING_FARE_BAND)
    )
    rows = _with_premium(model, typed_rows).select(
        *ROW_KEY,
        nullif("stated_class", lit("")).alias("stated_class"),
        band.alias("band")
    )
    return join_summary(
        rows, _predict_class_per_band(_with_premium(model, history)), ["band"], "left"
    ).drop("band")


def travel_class_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the travel class of raw rows, to impute missing or unknown labels and detect incorrect ones."""
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    eligible = filter_valid_rows(
        raw,
        lookups,
        [rule for rule in row_rules() if rule.code not in _REPAIRABLE_REASONS],
    )
    return predict_travel_classes(
        read_table(spark, data_dir, "fare_history"), to_typed_rows(eligible, lookups)
    )
