"""Route network analysis over the fare history. Fares are aggregated to routes before any graph algorithm runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from faremart.operators import graphs
from faremart.operators.connections import find_onward_flights
from faremart.operators.joins import join_summary
from faremart.schemas import FARE_COLUMN
from faremart.session import run_concurrently
from faremart.sources.scratch import materialize
from faremart.sources.tables import read_table


def _build_route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one edge per route, with its booking count as ``weight`` and its minimum positive fare as ``price``."""
    history = read_table(spark, data_dir, "fare_history")
    routes = history.groupBy(
        col("source_code").alias("src"), col("destination_code").alias("dst")
    )
    price = F.min(when(col(FARE_COLUMN) > 0, col(FARE_COLUMN)))
    return materialize(routes.agg(count("*").alias("weight"), price.alias("price")))


def onward_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each priced flight, summarize the onward flights departing one to six hours after its arrival."""
    return find_onward_flights(read_table(spark, data_dir, "fare_history"))


def cheapest_fare_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest fare over any number of legs for each connected airport pair, with the direct fare."""
    legs = _build_route_edges(spark, data_dir).filter(
        "src != dst AND price IS NOT NULL"
    )
    direct_fares = legs.select("src", "dst", col("price").alias("direct_bdt"))
    return (
        graphs.find_cheapest_paths(legs)
        .join(direct_fares, ["src", "dst"], "left")
        .toDF(
            "source_code",
            "destination_code",
            "cheapest_bdt",
            "cheapest_legs",
            "fewest_legs",
            "direct_bdt",
        )
    )


def route_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's weakly connected (network) and strongly connected (round trip) components.

    Each component is identified by its minimum airport code.
    """
    routes = _build_route_edges(spark, data_dir)

    def with_component_stats(members: DataFrame, prefix: str) -> DataFrame:
        aggregates = (
            F.min("node").alias(f"{prefix}_id"),
            count("*").alias(f"{prefix}_size"),
        )
        return join_summary(
            members, members.groupBy("component").agg(*aggregates), ["component"]
        ).drop("component")

    networks, round_trips = run_concurrently(
        spark,
        lambda: with_component_stats(graphs.connected_components(routes), "network"),
        lambda: with_component_stats(
            materialize(graphs.strong_components(routes)), "round_trip"
        ),
    )
    return networks.join(round_trips, "node").withColumnRenamed("node", "airport_code")


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route network, with routes weighted by booking count."""
    routes = _build_route_edges(spark, data_dir)
    endpoints = routes.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, outgoing, incoming)"
    )
    traffic = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing_bookings"),
        F.sum("incoming").alias("incoming_bookings"),
    )
    return (
        graphs.page_rank(routes)
        .join(traffic, "node")
        .withColumnRenamed("node", "airport_code")
    )
