"""Route-level models: segmentation and booking forecasts."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    explode,
    lit,
    log,
    map_from_arrays,
    stddev_pop,
    struct,
    zeroifnull,
)

from faremart.schemas import FARE_COLUMN, ROUTE_KEY
from faremart.sources.scratch import materialize, materialize_measured
from faremart.sources.tables import read_table

# Maximum number of seeds to try. k-means can produce an empty cluster, and is then retried with the next seed.
_NUM_SEEDS = 20

# A run that has not converged after this many iterations is discarded, like one with an empty cluster.
_MAX_ITERATIONS = 1000


def segment_routes(fares: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster routes by the standardised logarithms of their bookings and mean fare. Segment 1 is the busiest."""
    features = ("bookings", "mean_fare_bdt")
    route_stats = (
        fares.filter(col(FARE_COLUMN) > 0)
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("bookings"),
            (F.sum(FARE_COLUMN) / count("*")).cast("double").alias("mean_fare_bdt"),
        )
    )
    routes, moments = materialize_measured(
        route_stats,
        **{f"mean_{feature}": avg(log(feature)) for feature in features},
        **{f"spread_{feature}": stddev_pop(log(feature)) for feature in features},
    )

    def standardise(feature: str) -> Column:
        stddev = moments[f"spread_{feature}"]
        return (
            (log(feature) - moments[f"mean_{feature}"]) / stddev if stddev else lit(0.0)
        )

    points = routes.withColumn("point", array(*map(standardise, features)))
    centroids = [
        row.point for row in points.select("point").distinct().take(num_segments + 1)
    ]
    if len(centroids) > num_segments:
        centroids = _fit_k_means(
            points.select(array_to_vector("point").alias("features")), num_segments
        )

    def squared_distance_to(segment_id: int, centroid: list[float]) -> Column:
        distance = sum(
            (col("point")[axis] - coordinate) ** 2
            for axis, coordinate in enumerate(centroid)
        )
        return struct(distance.alias("distance"), lit(segment_id).alias("segment"))

    distances = [
        squared_distance_to(*pair)
        for pair in enumerate(sorted(centroids or [[0.0]], reverse=True), 1)
    ]
    return points.select(
        *routes.columns, array_min(array(*distances))["segment"].alias("segment")
    )


def _fit_k_means(points: DataFrame, k: int) -> list[list[float]]:
    for seed in range(_NUM_SEEDS):
        model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.005).fit(points)
        if (
            model.summary.numIter < _MAX_ITERATIONS
            and sum(size > 0 for size in model.summary.clusterSizes) == k
        ):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(f"k-means settled on no {k} non-empty segments")


def forecast_bookings(fares: DataFrame, horizon: int = 3) -> DataFrame:
    """Hold out the last ``horizon`` batches and return forecast and actual bookings for each training route.

    Most routes are too sparse to fit their own trend, so the training batch totals are extrapolated and then
    allocated by each route's share of bookings.
    """
    counts = materialize(
        fares.groupBy("batch_id", *ROUTE_KEY).agg(count("*").alias("bookings"))
    )
    totals = counts.groupBy("batch_id").agg(F.sum("bookings").alias("bookings"))
    series = totals.orderBy("batch_id").collect()
    training_batches = series[:-horizon]
    holdout_ids = [batch.batch_id for batch in series[-horizon:]]
    projected = (
        _project([batch.bookings for batch in training_batches], horizon)
        if training_batches
        else [0.0] * horizon
    )

    training = counts.filter(~col("batch_id").isin(holdout_ids))
    routes, metrics = materialize_measured(
        training.groupBy(*ROUTE_KEY).agg(F.sum("bookings").alias("so_far")),
        bookings=F.sum("so_far"),
    )
    scale_factors = [
        total / (metrics["bookings"] or 1) for total in projected[: len(holdout_ids)]
    ]
    scale_by_batch = map_from_arrays(
        lit(holdout_ids).cast("array<string>"), lit(scale_factors).cast("array<double>")
    )
    return (
        routes.select("*", explode(scale_by_batch).alias("batch_id", "per_booking"))
        .join(counts, [*ROUTE_KEY, "batch_id"], "left")
        .select(
            *ROUTE_KEY,
            "batch_id",
            zeroifnull("bookings").alias("bookings"),
            (col("so_far") * col("per_booking")).alias("forecast_bookings"),
        )
    )


def _project(totals: list[int], horizon: int) -> list[float]:
    """Extrapolate a series with repeated median regression, which is robust to a partially delivered batch."""
    values = np.array(totals, float)
    steps = np.arange(len(totals))

    def median_slope_from(step: int) -> float:
        return np.median(
            np.delete(values - values[step], step) / np.delete(steps - step, step)
        )

    slope = (
        np.median([median_slope_from(step) for step in steps])
        if len(totals) > 1
        else 0.0
    )
    intercept = np.median(values - slope * steps)
    return np.maximum(
        intercept + slope * (len(totals) + np.arange(horizon)), 0
    ).tolist()


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into five segments by booking volume and fare level."""
    return segment_routes(read_table(spark, data_dir, "fare_history"))


def route_bookings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's forecast and actual bookings for the last three batches."""
    return forecast_bookings(read_table(spark, data_dir, "fare_history"))
