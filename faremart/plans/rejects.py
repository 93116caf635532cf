"""Jobs that quarantine invalid raw rows and analyze, count, sample and export the rejects."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
    to_json,
    when,
)

from faremart.errors import EmptyBatchError
from faremart.functions.digests import fingerprint
from faremart.functions.text import normalize_label
from faremart.functions.times import utc_now
from faremart.operators import quarantine, rules
from faremart.operators.duplicates import build_duplicate_rejects
from faremart.operators.follow_up import match_rejects_to_clean_rows
from faremart.operators.gates import compute_reject_rates
from faremart.operators.joins import join_summary
from faremart.operators.lookups import Lookups
from faremart.operators.repairs import propose_repairs
from faremart.operators.sampling import stratified_sample
from faremart.schemas import FIELDS, ROW_KEY
from faremart.settings import DEFAULT_SETTINGS, Settings
from faremart.sources.exports import read_rejected_rows, write_rejected_rows
from faremart.sources.lookups import read_raw_with_lookups
from faremart.sources.scratch import materialize, materialize_measured
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_rejects(
    warehouse: Warehouse,
    raw: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate the raw rows and overwrite the rejects table with the resulting reject records."""
    records = quarantine.reject_records(raw, lookups, settings)
    return warehouse.publish("rejects", records.withColumn("rejected_at", utc_now()))


def quarantine_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate raw rows against all twelve rules, publish the rejects, and return their keys and reason codes."""
    rejects = publish_rejects(
        warehouse or Warehouse.scratch(spark), *read_raw_with_lookups(spark, data_dir)
    )
    return rejects.select(*ROW_KEY, "reason_code")


def reject_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows with missing values, listing the blank fields."""
    return quarantine.build_violation_records(
        read_table(spark, data_dir, "raw_fares"), rules.completeness_rules()
    )


def reject_bad_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows whose base fare, tax or total is non-numeric or negative."""
    return quarantine.build_violation_records(
        read_table(spark, data_dir, "raw_fares"), rules.fare_rules()
    )


def reject_bad_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows with unparseable timestamps or an arrival at or before departure."""
    return quarantine.build_violation_records(
        read_table(spark, data_dir, "raw_fares"), rules.time_rules()
    )


def reject_bad_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows whose duration or lead time is non-numeric or out of range."""
    return quarantine.build_violation_records(
        read_table(spark, data_dir, "raw_fares"), rules.measure_rules()
    )


def reject_bad_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows with an unknown airport or the same origin and destination."""
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    return quarantine.build_violation_records(raw, rules.route_rules(), lookups)


def reject_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows whose class, stopover label or season is not an allowed value."""
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    return quarantine.build_violation_records(raw, rules.category_rules(), lookups)


def reject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for duplicates within a batch, each referencing the first occurrence."""
    duplicates = build_duplicate_rejects(
        read_table(spark, data_dir, "raw_fares"), fingerprint=fingerprint(FIELDS)
    )
    return duplicates.select(
        *ROW_KEY, "reason_code", "reason_detail", "first_row_num", "fingerprint"
    )


def reject_rate_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each batch's reject rate against the configured threshold.

    Blocked batches are logged with their reject counts by reason. Raises ``EmptyBatchError`` if the input is empty.
    """
    counts = quarantine.tally(
        *read_raw_with_lookups(spark, data_dir), ["batch_id"], settings
    )
    gate_results, metrics = materialize_measured(
        compute_reject_rates(counts, settings), batches=count("*")
    )
    if not metrics["batches"]:
        raise EmptyBatchError("no rows landed")
    for batch in (
        gate_results.filter("NOT passed")
        .withColumn("by_reason", to_json("by_reason"))
        .toLocalIterator()
    ):
        log.error(
            "batch %s is blocked at a reject rate of %s: %s",
            batch.batch_id,
            batch.reject_rate,
            batch.by_reason,
        )
    return gate_results.drop("by_reason")


def reject_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each batch's reject reasons by frequency and count the rows rejected solely for each reason."""
    counts = quarantine.tally(*read_raw_with_lookups(spark, data_dir), ["batch_id"])
    rank_window = Window.partitionBy("batch_id").orderBy(
        desc("reject_records"), "reason_code"
    )
    return (
        quarantine.count_by_reason(counts, ["batch_id"])
        .filter(col("reason_code") != "")
        .select("batch_id", "reason_code", "reject_records", "sole_reason_rows")
        .withColumn("rank_position", row_number().over(rank_window))
    )


def quality_scorecard(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("airline", "booking_source"),
) -> DataFrame:
    """Return the reject rate and most frequent reject reason for each value of the given dimensions."""
    members = [
        struct(
            lit(name).alias("dimension"),
            coalesce(normalize_label(name), lit("")).alias("member"),
        )
        for name in dimensions
    ]
    counts = quarantine.tally(*read_raw_with_lookups(spark, data_dir), dimensions)
    by_reason = quarantine.count_by_reason(
        counts.select("*", inline(array(*members))), ["dimension", "member"]
    )
    reason_sort_key = when(
        col("reject_records") > 0, struct(-col("reject_records"), "reason_code")
    )
    return by_reason.groupBy("dimension", "member").agg(
        F.sum("rows_ingested").alias("rows_ingested"),
        F.sum("rows_rejected").alias("rows_rejected"),
        (F.sum("rows_rejected") / F.sum("rows_ingested")).alias("reject_rate"),
        F.min(reason_sort_key)["reason_code"].alias("top_reason"),
    )


def reject_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of rejects for manual review, stratified by batch and reason."""
    records = quarantine.reject_records(*read_raw_with_lookups(spark, data_dir))
    keys = materialize(records.select("batch_id", "reason_code", "raw_row_num"))
    return stratified_sample(
        keys, ["batch_id", "reason_code"], "raw_row_num", size, seed
    )


def repairable_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose repairs, such as trimming a number, that would make rejected rows valid. No data is modified."""
    return propose_repairs(*read_raw_with_lookups(spark, data_dir))


def reject_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each rejected offer later arrived as a valid row, so only unresolved ones are re-requested."""
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    return match_rejects_to_clean_rows(raw, quarantine.reject_records(raw, lookups))


def rejected_rows_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export rejected rows and their reasons to CSV for the data owner, then read the export back and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    rejected = join_summary(
        raw,
        quarantine.reasons_per_row(quarantine.reject_records(raw, lookups)),
        ROW_KEY,
    )
    with warehouse.release() as release:
        write_rejected_rows(rejected, release.export_folder("returned_rows"))
    return read_rejected_rows(spark, warehouse.location("returned_rows")).select(
        *ROW_KEY, "reasons", *FIELDS
    )
