"""Predict the risk of a discrepancy in a sale's total from its booking channel, airline, cabin and lead time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from faremart.models.fares import UNLIMITED_LABELS, HOLDOUT_BATCHES
from faremart.operators.batches import split_latest_batches
from faremart.operators.staging import has_discrepancy
from faremart.schemas import ROW_KEY
from faremart.sources.scratch import materialize_measured, create_scratch_folder
from faremart.sources.tables import read_table

_LEAD_BAND = "string(floor(log2(greatest(days_before_departure, 0) + 1)))"

# Surcharges are specific to a sales channel, so the channel is also crossed with airline and lead time.
_FEATURES = {
    "channel": "lower(booking_source)",
    "carrier": "lower(airline)",
    "cabin": "lower(travel_class)",
    "lead_band": _LEAD_BAND,
    "channel_and_carrier": "lower(concat_ws('/', booking_source, airline))",
    "channel_and_lead_band": f"concat_ws('/', lower(booking_source), {_LEAD_BAND})",
}

# Training converges once the relative loss improvement is below this tolerance, and fails at the iteration limit.
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 2000


def _with_features_and_label(fares: DataFrame) -> DataFrame:
    features = {name: expr(expression) for name, expression in _FEATURES.items()}
    return fares.withColumns({**features, "has_fare_discrepancy": has_discrepancy()})


def score_discrepancy_risk(train_df: DataFrame, fares: DataFrame) -> DataFrame:
    """Score fares with a logistic regression, trained on distinct feature and label combinations weighted by count."""
    label = col("has_fare_discrepancy").cast("double").alias("label")
    counts, metrics = materialize_measured(
        _with_features_and_label(train_df).groupBy(*_FEATURES, label).count(),
        rows=F.sum("count"),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    scored = _with_features_and_label(fares)
    if metrics["lowest"] == metrics["highest"]:
        risk = lit(metrics["lowest"]).cast("double")
    else:
        scored = _fit(counts, metrics["rows"]).transform(scored)
        risk = vector_to_array("probability")[1]
    return scored.select(*ROW_KEY, "has_fare_discrepancy", risk.alias("risk"))


def _fit(counts: DataFrame, row_count: int) -> PipelineModel:
    labels_sql = ", ".join(f"concat_ws('=', '{name}', {name})" for name in _FEATURES)
    regression = LogisticRegression(
        weightCol="count", regParam=2 / row_count, standardization=False
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, array({labels_sql}) AS labels FROM __THIS__"
        ),
        CountVectorizer(
            inputCol="labels", outputCol="features", vocabSize=UNLIMITED_LABELS
        ),
        regression.setParams(tol=_TOLERANCE, maxIter=_MAX_ITERATIONS),
    ]
    model = Pipeline(stages=stages).fit(counts)
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the discrepancy model has not converged in {_MAX_ITERATIONS} passes"
        )
    # Save and reload: a newly fitted model references its session, which is not serializable after observing metrics.
    model_path = f"{create_scratch_folder(counts.sparkSession)}/model"
    model.save(model_path)
    return PipelineModel.load(model_path)


def discrepancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the discrepancy model on the earlier batches and score the latest batches for audit."""
    return score_discrepancy_risk(
        *split_latest_batches(
            read_table(spark, data_dir, "fare_history"), HOLDOUT_BATCHES
        )
    )
