"""Predict a flight's expected fare with a ridge regression on the log fare, trained from a single scan of the data."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, greatest, least, lit

from faremart.operators.batches import split_latest_batches
from faremart.schemas import FARE_COLUMN, ROUTE_KEY, ROW_KEY
from faremart.sources.scratch import materialize_measured
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HOLDOUT_BATCHES = 4

# A vocabulary size large enough that CountVectorizer keeps every label.
UNLIMITED_LABELS = 2**31 - 1

_CATEGORICAL_FEATURES = (
    "airline",
    "travel_class",
    "seasonality",
    "stopovers",
    *ROUTE_KEY,
)

# Numeric features are defined in SQL so that they are saved with the model. Each is clamped to a plausible range,
# which also fills in nulls, so a malformed row cannot produce an extreme prediction.
_HOURS = "least(greatest(double(duration_hrs), 0.25D), 48D)"
_LEAD_DAYS = "greatest(least(double(days_before_departure), 365D), 0D)"
_NUMERIC_FEATURES = {
    "log_hours": f"ln({_HOURS})",
    "log_hours_squared": f"pow(ln({_HOURS}), 2)",
    "log_lead_days": f"log1p({_LEAD_DAYS})",
    "urgency": f"exp(-{_LEAD_DAYS} / 14)",
    "years_since_2000": "least(greatest(datediff(date(departure_at), DATE '2000-01-01') / 365.25D, 0D), 100D)",
}

# Training rows are grouped by their categorical features and these buckets.
_BANDS = ("floor(log_lead_days) AS lead_band", "floor(years_since_2000) AS year")

# Approximate logarithms of the minimum and maximum fare that can be stored.
_LOG_FARE_RANGE = (-4.6, 23.0)


def train_fare_model(fares: DataFrame) -> PipelineModel | None:
    """Fit the model on rows with a positive fare, or return None if there are none. No monetary column is a feature.

    The model adds a ``log_expected`` column and treats unseen categories as average. It uses the exact
    normal-equation solver, which MLlib limits to 4,096 features.
    """
    labels_sql = ", ".join(
        f"concat_ws('=', '{name}', lower({name}))" for name in _CATEGORICAL_FEATURES
    )
    numeric_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in _NUMERIC_FEATURES.items()
    )
    numeric_transformer = SQLTransformer(
        statement=f"SELECT *, {numeric_sql} FROM __THIS__"
    )

    # A linear relationship also holds for group means, so train on the means, weighted by group size.
    positive_fares = numeric_transformer.transform(
        fares.filter(col(FARE_COLUMN) > 0)
    ).withColumn("log_fare", F.log(FARE_COLUMN))
    mean_exprs = [avg(name).alias(name) for name in ("log_fare", *_NUMERIC_FEATURES)]
    group_means = positive_fares.groupBy(
        *_CATEGORICAL_FEATURES, *map(expr, _BANDS)
    ).agg(count("*").alias("sales"), *mean_exprs)
    train_df, metrics = materialize_measured(group_means, sales=F.sum("sales"))
    if not metrics["sales"]:
        return None

    regression = LinearRegression(
        labelCol="log_fare", predictionCol="log_expected", weightCol="sales"
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, array({labels_sql}) AS labels FROM __THIS__"
        ),
        CountVectorizer(
            inputCol="labels", outputCol="label_flags", vocabSize=UNLIMITED_LABELS
        ),
        VectorAssembler(
            inputCols=["label_flags", *_NUMERIC_FEATURES], outputCol="features"
        ),
        regression.setParams(
            regParam=1 / metrics["sales"], standardization=False, solver="normal"
        ),
    ]
    return PipelineModel(
        [numeric_transformer, *Pipeline(stages=stages).fit(train_df).stages]
    )


def with_expected_fare(model: PipelineModel | None, fares: DataFrame) -> DataFrame:
    """Add ``predicted_fare_bdt``, which is finite and positive; null only if there is no model."""
    if model is None:
        return fares.withColumn("predicted_fare_bdt", lit(None).cast("double"))
    low, high = map(lit, _LOG_FARE_RANGE)
    predicted = exp(least(greatest("log_expected", low), high))
    return model.transform(fares).select(
        *fares.columns, predicted.alias("predicted_fare_bdt")
    )


def fare_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train on the earlier batches, score the latest ones, and publish the model, predictions and error metrics."""
    warehouse = warehouse or Warehouse.scratch(spark)
    train_df, holdout_df = split_latest_batches(
        read_table(spark, data_dir, "fare_history"), HOLDOUT_BATCHES
    )
    model = train_fare_model(train_df)
    predictions = with_expected_fare(model, holdout_df).select(
        *ROW_KEY, FARE_COLUMN, "predicted_fare_bdt"
    )
    with warehouse.release() as release:
        if model:
            model.save(release.export_folder("fare_model"))
        release.replace("fare_predictions", predictions)
        saved_predictions = release.read("fare_predictions")
        abs_log_error = F.abs(F.log("predicted_fare_bdt") - F.log(FARE_COLUMN))
        release.replace(
            "fare_model_error",
            saved_predictions.agg(
                count(abs_log_error).alias("rows"),
                avg(abs_log_error).alias("log_error"),
            ),
        )
    log.info(
        "fare model on held-out batches: %s", release.read("fare_model_error").first()
    )
    return saved_predictions
