"""Jobs that publish the fare marts from stored history, reconcile them and report on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from faremart.functions.times import utc_now
from faremart.operators import marts
from faremart.operators.batches import split_latest_batches
from faremart.operators.gates import reconcile_row_counts
from faremart.schemas import ROUTE_KEY
from faremart.settings import DEFAULT_SETTINGS, Settings
from faremart.sources.scratch import materialize
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Release, Warehouse


def _read_history_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.stored_fares_to_cells(read_table(spark, data_dir, "fare_history"))


def publish_mart(warehouse: Warehouse | None, name: str, mart: DataFrame) -> DataFrame:
    """Publish a mart with a ``built_at`` timestamp and return the published table without that column."""
    warehouse = warehouse or Warehouse.scratch(mart.sparkSession)
    return warehouse.publish(name, mart.withColumn("built_at", utc_now())).drop(
        "built_at"
    )


def write_all_marts(
    release: Release, cells: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Build the four marts from a single scan of ``cells``, write them to the release and read them back."""
    marts_by_name = marts.build_all_marts(
        materialize(marts.aggregate_cells(cells, marts.MART_GRAIN)), settings
    )
    release.replace_all(
        {
            name: mart.withColumn("built_at", utc_now())
            for name, mart in marts_by_name.items()
        }
    )
    return {name: release.read(name) for name in marts_by_name}


def publish_all_marts(
    warehouse: Warehouse, cells: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Publish all four marts atomically."""
    with warehouse.release() as release:
        return write_all_marts(release, cells, settings)


def merge_into_route_mart(warehouse: Warehouse, fares: DataFrame) -> None:
    """Incrementally merge complete batches of fares into the route mart without rescanning earlier batches.

    State is stored alongside the mart: partial aggregates per route, airline and spelling variant, the merged
    batch IDs, and the ranks before the latest merge. Batches that were already merged are skipped.
    """
    new_cells = marts.aggregate_cells(
        marts.stored_fares_to_cells(fares), ["batch_id", *marts.ROUTE_GRAIN]
    )
    is_update = "route_batches" in warehouse
    if is_update:
        new_cells = new_cells.join(
            warehouse.read("route_batches"), "batch_id", "left_anti"
        )
    new_cells = materialize(new_cells)
    if is_update and new_cells.isEmpty():
        return

    cells = new_cells.drop("batch_id")
    batches = new_cells.select("batch_id").distinct()
    existing_cells = warehouse.read("route_cells") if is_update else cells.limit(0)
    if is_update:
        batches = batches.union(warehouse.read("route_batches"))
    cells = marts.aggregate_cells(cells.unionByName(existing_cells), marts.ROUTE_GRAIN)
    ranks = marts.popular_routes(existing_cells).select(
        *ROUTE_KEY, col("rank_position").alias("previous_rank")
    )
    with warehouse.release() as release:
        release.replace_all(
            {
                "route_cells": cells,
                "route_batches": batches,
                "previous_route_ranks": ranks,
            }
        )
        mart = marts.popular_routes(release.read("route_cells"))
        release.replace("kpi_popular_routes", mart.withColumn("built_at", utc_now()))


def kpi_fare_by_airline(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the average, minimum and maximum fares per airline."""
    mart = marts.fare_by_airline(_read_history_cells(spark, data_dir))
    return publish_mart(warehouse, "kpi_fare_by_airline", mart)


def kpi_seasonal_variation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each season's average fare and its premium over the regular season."""
    mart = marts.seasonal_variation(_read_history_cells(spark, data_dir))
    return publish_mart(warehouse, "kpi_seasonal_variation", mart)


def kpi_bookings_by_airline(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each airline's booking count, market share, route count and total fares."""
    mart = marts.bookings_by_airline(_read_history_cells(spark, data_dir))
    return publish_mart(warehouse, "kpi_bookings_by_airline", mart)


def kpi_popular_routes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish all directed routes, ranked by bookings."""
    mart = marts.popular_routes(_read_history_cells(spark, data_dir))
    return publish_mart(warehouse, "kpi_popular_routes", mart)


def top_routes(spark: SparkSession, data_dir: str, count: int = 8) -> DataFrame:
    """Return the top ``count`` routes by bookings, with their average fares."""
    ranked = marts.popular_routes(_read_history_cells(spark, data_dir))
    return ranked.filter(col("rank_position") <= count).drop(
        "source_name", "airlines_serving"
    )


def kpi_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by fare and by bookings, and seasons by premium, in a single scan of the fare history."""
    cells = materialize(
        marts.aggregate_cells(
            _read_history_cells(spark, data_dir),
            ["airline", "seasonality", "is_peak_season"],
        )
    )
    return marts.build_leaderboard(
        marts.fare_by_airline(cells), marts.seasonal_variation(cells)
    )


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and reconcile it against fresh marts and against stale marts missing the latest batch."""
    history = read_table(spark, data_dir, "fare_history")
    with Warehouse.scratch(spark).release() as release:
        rows_written = release.replace("fact", history)
        fact = release.read("fact")
        cells = materialize(
            marts.aggregate_cells(
                marts.stored_fares_to_cells(fact), ["batch_id", *marts.MART_GRAIN]
            )
        )
        scenarios = {"fresh": cells, "stale": split_latest_batches(cells)[0]}
        release.replace_all(
            {
                f"{scenario}_{name}": mart.withColumn("built_at", utc_now())
                for scenario, scenario_cells in scenarios.items()
                for name, mart in marts.build_all_marts(scenario_cells).items()
            }
        )

    def reconcile_scenario(scenario: str) -> DataFrame:
        written_marts = {
            name: release.read(f"{scenario}_{name}") for name in marts.MART_NAMES
        }
        return reconcile_row_counts(fact, written_marts, rows_written).select(
            lit(scenario).alias("scenario"), "*"
        )

    return reconcile_scenario("fresh").union(reconcile_scenario("stale"))


def incremental_route_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the route mart incrementally and return each route's current and previous rank.

    Earlier batches are merged first, then the latest batch is merged twice to exercise idempotency.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    earlier_batches, latest_batch = split_latest_batches(
        read_table(spark, data_dir, "fare_history")
    )
    for fares in (earlier_batches, latest_batch, latest_batch):
        merge_into_route_mart(warehouse, fares)
    routes = warehouse.read("kpi_popular_routes").join(
        warehouse.read("previous_route_ranks"), list(ROUTE_KEY), "left"
    )
    return routes.select(
        *ROUTE_KEY,
        "bookings",
        "avg_total_fare_bdt",
        "airlines_serving",
        "rank_position",
        "previous_rank",
    )
