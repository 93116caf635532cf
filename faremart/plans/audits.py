"""Data quality audits for issues that row validation misses, and low-cost approximate table profiling."""

from pyspark.sql import DataFrame, SparkSession

from faremart.operators import drift, duplicates, profiling, sketches, spelling
from faremart.operators.lookups import get_airport_codes
from faremart.sources.lookups import read_lookups
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Warehouse


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column per batch."""
    return profiling.profile_columns(read_table(spark, data_dir, "raw_fares"))


def category_domain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed labels with the allowed values to find unknown labels and unused entries."""
    allowed_values = read_lookups(spark, data_dir).allowed_values
    return profiling.label_coverage(
        read_table(spark, data_dir, "raw_fares"), allowed_values
    )


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport codes missing from the lookup and suggest a known code for likely typos."""
    airports = read_lookups(spark, data_dir).airports
    unknown_airports = profiling.find_unknown_airports(
        read_table(spark, data_dir, "raw_fares"), airports
    )
    return spelling.suggest_spellings(
        unknown_airports, get_airport_codes(airports), "airport_code", "suggested_code"
    )


def near_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows within a batch that differ in exactly one field, which the duplicate rule misses."""
    return duplicates.find_near_duplicates(read_table(spark, data_dir, "raw_fares"))


def resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of rows from earlier batches, which the per-batch duplicate rule cannot detect."""
    return duplicates.resent(read_table(spark, data_dir, "raw_fares"))


def airport_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored airport names and roles against the airport lookup."""
    history = read_table(spark, data_dir, "fare_history")
    return profiling.check_airport_consistency(
        history, read_table(spark, data_dir, "ref_airports")
    )


def duration_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows whose duration differs from arrival minus departure by more than a minute."""
    return profiling.find_duration_mismatches(
        read_table(spark, data_dir, "fare_history")
    )


def airline_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of each airline, which the marts count as separate carriers."""
    return spelling.cluster_airline_spellings(
        read_table(spark, data_dir, "fare_history")
    )


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the category, fare and lead time distributions between consecutive batches."""
    return drift.compute_distribution_drift(read_table(spark, data_dir, "fare_history"))


def batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers added, dropped or repriced by each refresh, per airline."""
    return drift.compute_offer_changes(read_table(spark, data_dir, "fare_history"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column."""
    return sketches.estimate_column_cardinality(
        read_table(spark, data_dir, "raw_fares")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent values in each raw column, such as hub airports and repeated defaults."""
    return sketches.estimate_frequent_values(read_table(spark, data_dir, "raw_fares"))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's median and upper fare quantiles, within a rank error of 0.01%."""
    return sketches.estimate_fare_quantiles(read_table(spark, data_dir, "fare_history"))


def approx_offers_to_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish offer sketches per airline and batch, and use them to estimate cumulative distinct offers."""
    offer_sketches = sketches.offer_sketches(
        read_table(spark, data_dir, "fare_history")
    )
    return sketches.estimate_offers_to_date(
        (warehouse or Warehouse.scratch(spark)).publish(
            "offer_sketches", offer_sketches
        )
    )
