"""Pricing reports over ``fare_history``."""

from pyspark.sql import DataFrame, SparkSession

from faremart.operators import pricing
from faremart.sources.tables import read_table


def markup_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fare discrepancies by booking source and variance percentage to reveal fixed markups."""
    return pricing.summarize_markups(read_table(spark, data_dir, "fare_history"))


def fare_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares into a cube by airline, class and season, including all subtotals."""
    return pricing.cube(read_table(spark, data_dir, "fare_history"))


def route_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare percentiles per route and class to show the spread that mart averages do not capture."""
    return pricing.market_percentiles(read_table(spark, data_dir, "fare_history"))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid fares that are outliers for their route and class, e.g. due to a misplaced decimal point."""
    return pricing.find_outliers(read_table(spark, data_dir, "fare_history"))


def route_season_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peak season's fare premium over the regular season for the same route and class."""
    return pricing.season_premiums(read_table(spark, data_dir, "fare_history"))


def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the season calendar from the source labels and count the rows with conflicting labels."""
    return pricing.season_periods(read_table(spark, data_dir, "fare_history"))


def lead_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative fares and cumulative booking share by class and days before departure."""
    return pricing.lead_time_profile(read_table(spark, data_dir, "fare_history"))


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's market concentration, leading airline and cheapest airline."""
    return pricing.competition_by_route(read_table(spark, data_dir, "fare_history"))


def monthly_fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like fare index, month over month and year over year."""
    return pricing.fare_index(read_table(spark, data_dir, "fare_history"))


def rolling_route_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's daily bookings and its metrics over a trailing 28-day window."""
    return pricing.rolling_route_metrics(read_table(spark, data_dir, "fare_history"))
