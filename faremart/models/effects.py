"""Estimate the effects of airline, season, class, stops and route on fares, which simple averages confound.

The log fare is an intercept plus one effect per factor, fitted by ridge regression with a penalty of 1. Route has
high cardinality, but each row has only one, so a route's effect follows from the effects of the other factors' labels:

    route effect = (route's target - sum(rows shared with a label * label's effect)) / (route's bookings + 1)

Spark substitutes this into the labels' normal equations. That small system is solved directly on the driver, and a
join recovers the route effects.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    lit,
    log,
    split,
    struct,
)

from faremart.errors import BadParameter
from faremart.operators.joins import join_summary
from faremart.schemas import FARE_COLUMN
from faremart.sources.scratch import materialize, materialize_measured
from faremart.sources.tables import read_table

_FACTORS = {
    "airline": "lower(airline)",
    "seasonality": "lower(seasonality)",
    "travel_class": "lower(travel_class)",
    "stopovers": "lower(stopovers)",
    "route": "concat(source_code, '>', destination_code)",
}

# The normal equations are collected to the driver and take 128 MB at this limit. More labels raise an error.
MAX_LABELS = 4000

_LABELS = "array('intercept=', airline, seasonality, travel_class, stopovers)"


def estimate_factor_effects(fares: DataFrame) -> DataFrame:
    """Return one row per factor level, plus one for the intercept, with its fare ``multiplier``."""
    keys = [
        expr(f"concat('{factor}=', {level}) AS {factor}")
        for factor, level in _FACTORS.items()
    ]
    grouped = fares.filter(col(FARE_COLUMN) > 0).groupBy(*keys)
    metric_exprs = {name: F.sum(name) for name in ("bookings", "log_sum")}
    group_totals, metrics = materialize_measured(
        grouped.agg(
            count("*").alias("bookings"), F.sum(log(FARE_COLUMN)).alias("log_sum")
        ),
        **metric_exprs,
    )
    if not (row_count := metrics["bookings"]):
        schema = (
            "factor string, factor_level string, bookings bigint, multiplier double"
        )
        return fares.sparkSession.createDataFrame([], schema)

    mean_log_fare = metrics["log_sum"] / row_count
    group_totals = group_totals.selectExpr(
        "route",
        f"{_LABELS} AS labels",
        "bookings",
        f"log_sum - bookings * {mean_log_fare}D AS target",
    )
    agg_exprs = F.sum("bookings").alias("bookings"), F.sum("target").alias("target")
    route_totals = materialize(group_totals.groupBy("route").agg(*agg_exprs))
    route_label_totals = materialize(
        group_totals.withColumn("key", explode("labels"))
        .groupBy("route", "key")
        .agg(*agg_exprs)
    )
    label_effects = _solve_label_effects(group_totals, route_totals, route_label_totals)

    explained = route_label_totals.join(
        broadcast(label_effects.select("key", "effect")), "key"
    ).groupBy("route")
    explained = explained.agg(expr("sum(bookings * effect) AS explained"))
    route_effects = route_totals.join(explained, "route").selectExpr(
        "route", "bookings", "(target - explained) / (bookings + 1)"
    )
    return _to_multipliers(
        label_effects.filter("key != 'intercept='").union(route_effects),
        row_count,
        mean_log_fare,
    )


def _solve_label_effects(
    group_totals: DataFrame, route_totals: DataFrame, route_label_totals: DataFrame
) -> DataFrame:
    """Solve the normal equations and return each label's ``key``, ``bookings`` and ``effect``."""
    with_route_totals = route_label_totals.join(
        route_totals.selectExpr(
            "route", "bookings + 1D AS weight", "target AS route_target"
        ),
        "route",
    )
    target = expr("sum(target - bookings * route_target / weight)")
    label_rows = (
        with_route_totals.groupBy("key")
        .agg(F.sum("bookings"), target)
        .take(MAX_LABELS + 1)
    )
    if len(label_rows) > MAX_LABELS:
        raise BadParameter(
            f"there are over {MAX_LABELS} airlines, seasons, classes and stopover labels"
        )
    keys, bookings, targets = zip(*label_rows)

    direct_terms = group_totals.selectExpr(
        "explode(labels) AS key", "labels", "double(bookings) AS entry"
    )
    other_labels = route_label_totals.selectExpr(
        "route", "key AS other", "bookings AS other_bookings"
    )
    indirect_terms = with_route_totals.join(other_labels, "route").selectExpr(
        "key", "other", "-bookings / weight * other_bookings"
    )
    entries = direct_terms.selectExpr("key", "explode(labels) AS other", "entry").union(
        indirect_terms
    )
    entries = entries.groupBy("key", "other").agg(F.sum("entry").alias("entry"))
    index_by_key = {key: index for index, key in enumerate(keys)}
    matrix = np.diag([float(k != "intercept=") for k in keys])
    for key, equation in (
        entries.groupBy("key")
        .agg(collect_list(struct("other", "entry")))
        .toLocalIterator()
    ):
        matrix[index_by_key[key], [index_by_key[term.other] for term in equation]] += [
            term.entry for term in equation
        ]
    effect_rows = zip(keys, bookings, np.linalg.solve(matrix, targets).tolist())
    return group_totals.sparkSession.createDataFrame(
        list(effect_rows), "key string, bookings bigint, effect double"
    )


def _to_multipliers(
    raw_effects: DataFrame, row_count: int, mean_log_fare: float
) -> DataFrame:
    key_parts = split("key", "=", 2)
    levels = raw_effects.select(
        key_parts[0].alias("factor"),
        key_parts[1].alias("factor_level"),
        "bookings",
        "effect",
    )
    # Re-center each factor's effects to sum to zero. Only the ridge penalty enforces this, and with billions of rows
    # it is lost to floating-point error.
    factor_means = levels.groupBy("factor").agg(avg("effect").alias("drift"))
    effects = (
        join_summary(levels, factor_means, ["factor"])
        .withColumn("effect", expr("effect - drift"))
        .drop("drift")
    )
    intercept = effects.agg(
        lit("intercept"),
        lit(""),
        lit(row_count),
        mean_log_fare - expr("sum(bookings * effect)") / row_count,
    )
    return (
        effects.union(intercept).withColumn("multiplier", exp("effect")).drop("effect")
    )


def fare_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fare multiplier for each airline, season, class, stopover label and route."""
    return estimate_factor_effects(read_table(spark, data_dir, "fare_history"))
