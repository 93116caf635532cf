"""Jobs that update stored fares: merge corrections, version rows and upsert the latest quotes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    zeroifnull,
)

from faremart.functions.times import truncate_to_month
from faremart.operators import corrections
from faremart.operators.batches import get_latest_batch_ids, split_latest_batches
from faremart.operators.marts import aggregate_cells, stored_fares_to_cells
from faremart.operators.staging import has_discrepancy
from faremart.plans.marts import publish_mart
from faremart.schemas import (
    AMOUNT_COLUMNS,
    FARE_COLUMN,
    MONEY_TOTAL_TYPE,
    OFFER_KEY,
    ROW_KEY,
)
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Warehouse


def _read_history_and_corrections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "fare_history"), read_table(
        spark, data_dir, "fare_corrections"
    )


def departure_month() -> Column:
    """Return the departure month, the partition key of the fact and offer tables."""
    return truncate_to_month(col("departure_at"))


def _collect_departure_months(fares: DataFrame) -> set[str]:
    return {
        row[0]
        for row in fares.select(departure_month().cast("string")).distinct().collect()
    }


def merge_corrections(
    warehouse: Warehouse, fares: DataFrame, change_feed: DataFrame
) -> DataFrame:
    """Publish the corrected fares as ``merged_fact``, along with the unapplied corrections.

    The change feed is cumulative and the merge is idempotent. Deleted keys are kept as tombstones in
    ``deleted_fares`` so that their corrections are not reported as unmatched when the feed is replayed.
    """
    merged = corrections.apply_corrections(fares, change_feed).withColumn(
        "has_fare_discrepancy", has_discrepancy()
    )
    with warehouse.release() as release:
        known_keys = fares.select(*ROW_KEY)
        if "deleted_fares" in release.tables:
            known_keys = known_keys.union(release.read("deleted_fares"))
        deleted_keys = known_keys.join(
            change_feed.filter("change_type = 'delete'"), list(ROW_KEY), "left_semi"
        ).distinct()
        unapplied = corrections.set_aside(known_keys, change_feed)
        release.replace_all(
            {
                "merged_fact": merged,
                "deleted_fares": deleted_keys,
                "corrections_set_aside": unapplied,
            }
        )
    return release.read("merged_fact")


def reload_batch(
    warehouse: Warehouse, batch_id: str, batch_rows: DataFrame, table: str = "fact"
) -> None:
    """Replace one batch in a fact table partitioned by month, rewriting only the affected partitions."""
    in_batch = col("batch_id") == batch_id
    with warehouse.release() as release:
        months = _collect_departure_months(
            release.read(table).filter(in_batch).unionByName(batch_rows)
        )
        other_batches = release.read(table, months).filter(~in_batch)
        release.replace_parts(
            table, other_batches.unionByName(batch_rows), departure_month(), months
        )


def upsert_offers(warehouse: Warehouse, incoming_fares: DataFrame) -> None:
    """Upsert fares into ``offers``, which holds the current and lowest fare for each offer.

    Both values are min/max aggregates, so the upsert is idempotent and independent of load order. Only the
    affected departure month partitions are read and rewritten.
    """
    quote_columns = ("loaded_at", *ROW_KEY, FARE_COLUMN)
    quotes = incoming_fares.select(
        *OFFER_KEY, *quote_columns, col(FARE_COLUMN).alias("lowest_fare_bdt")
    )
    months = _collect_departure_months(incoming_fares)
    with warehouse.release() as release:
        if "offers" in release.tables:
            quotes = quotes.unionByName(release.read("offers", months))
        offers = (
            quotes.groupBy(*OFFER_KEY)
            .agg(
                F.max(struct(*quote_columns)).alias("current"),
                F.min("lowest_fare_bdt").alias("lowest_fare_bdt"),
            )
            .select(*OFFER_KEY, "current.*", "lowest_fare_bdt")
        )
        release.replace_parts("offers", offers, departure_month(), months)


def airline_totals(fares: DataFrame) -> DataFrame:
    """Aggregate bookings, total fare, discrepancies and min/max fares per airline."""
    return aggregate_cells(stored_fares_to_cells(fares), ["airline"]).select(
        "airline",
        "bookings",
        col("fare_sum").cast(MONEY_TOTAL_TYPE).alias("total_fare_bdt"),
        "discrepancies",
        col("lowest_fare").alias("min_fare_bdt"),
        col("highest_fare").alias("max_fare_bdt"),
    )


def merge_fare_corrections(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge ``fare_corrections`` into ``fare_history`` and read the non-deleted rows back from the warehouse."""
    fact = merge_corrections(
        warehouse or Warehouse.scratch(spark),
        *_read_history_and_corrections(spark, data_dir),
    )
    return fact.select(
        *ROW_KEY, *AMOUNT_COLUMNS, "updates_applied", "has_fare_discrepancy"
    )


def fare_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the full version history of every fare row as an audit trail."""
    versions = corrections.build_version_history(
        *_read_history_and_corrections(spark, data_dir)
    )
    return (warehouse or Warehouse.scratch(spark)).publish("fare_versions", versions)


def restate_airline_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the airline totals, restate them with corrections applied, and return a before/after comparison."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history, change_feed = _read_history_and_corrections(spark, data_dir)
    before = publish_mart(warehouse, "airline_totals", airline_totals(history))
    # Recompute in full: a correction can remove an airline's min or max fare, which rules out an incremental update.
    after = publish_mart(
        warehouse,
        "airline_totals",
        airline_totals(corrections.apply_corrections(history, change_feed)),
    )

    def build_metric_columns(mart_alias: str) -> list[Column]:
        return [
            zeroifnull(f"{mart_alias}.bookings").alias(f"bookings_{mart_alias}"),
            zeroifnull(f"{mart_alias}.total_fare_bdt").alias(f"total_{mart_alias}_bdt"),
            zeroifnull(f"{mart_alias}.discrepancies").alias(
                f"discrepancies_{mart_alias}"
            ),
        ]

    comparison = before.alias("before").join(after.alias("after"), "airline", "left")
    return comparison.select(
        "airline",
        *build_metric_columns("before"),
        *build_metric_columns("after"),
        col("after.min_fare_bdt").alias("min_after_bdt"),
        col("after.max_fare_bdt").alias("max_after_bdt"),
    )


def partitioned_fact_reload(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Partition the history by departure month, reload the latest batch with corrections, and aggregate by month."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history, change_feed = _read_history_and_corrections(spark, data_dir)
    with warehouse.release() as release:
        release.replace("fact_by_month", history, departure_month())
    latest_batch_ids = get_latest_batch_ids(history)
    for batch_id in latest_batch_ids:
        in_batch = col("batch_id") == batch_id
        corrected_rows = corrections.apply_corrections(
            history.filter(in_batch), change_feed.filter(in_batch)
        )
        reload_batch(
            warehouse, batch_id, corrected_rows.drop("updates_applied"), "fact_by_month"
        )
    grouped_by_month = warehouse.read("fact_by_month").groupBy(
        departure_month().alias("departure_month")
    )
    return grouped_by_month.agg(
        count("*").alias("bookings"),
        F.sum(FARE_COLUMN).cast(MONEY_TOTAL_TYPE).alias("total_fare_bdt"),
        count_distinct("batch_id").alias("batches"),
        count_if(col("batch_id").isin(latest_batch_ids)).alias("reloaded_rows"),
    )


def upsert_latest_fares(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the earlier batches into the offer table, upsert the latest batch, and return the current offers."""
    warehouse = warehouse or Warehouse.scratch(spark)
    for incoming_fares in split_latest_batches(
        read_table(spark, data_dir, "fare_history")
    ):
        upsert_offers(warehouse, incoming_fares)
    return warehouse.read("offers").drop("loaded_at")
