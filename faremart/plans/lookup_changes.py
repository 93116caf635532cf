"""Update allowed values without code changes: merge lookup changes, then revalidate the raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, when

from faremart.errors import ReconciliationError
from faremart.functions.times import utc_now
from faremart.operators import lookup_changes
from faremart.operators.lookups import Lookups
from faremart.operators.quarantine import (
    build_violation_records,
    concat_reason_codes,
    exclude_rejects,
)
from faremart.operators.rules import row_rules
from faremart.operators.staging import to_typed_rows
from faremart.plans.rejects import publish_rejects
from faremart.schemas import FACT_SCHEMA, ROW_KEY
from faremart.settings import DEFAULT_SETTINGS, Settings
from faremart.sources.lookups import read_raw_with_lookups, read_published_lookups
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Warehouse

# Reason codes of the rules that depend on the lookup tables.
LOOKUP_REASONS = ("UNKNOWN_AIRPORT", "UNKNOWN_CATEGORY")


def merge_changes(
    warehouse: Warehouse,
    airports: DataFrame,
    allowed_values: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Apply the changes to both string-typed lookups and publish the results. Invalid changes are quarantined."""
    entries = lookup_changes.build_initial_entries(airports, allowed_values)
    invalid_changes = (
        lookup_changes.validate_changes(changes)
        .filter(col("reason").isNotNull())
        .distinct()
    )
    with warehouse.release() as release:
        release.replace(
            "lookup_entries", lookup_changes.apply_changes(entries, changes)
        )
        merged = release.read("lookup_entries")
        lookups = lookup_changes.entries_to_lookups(
            merged, Lookups.from_text(airports, allowed_values)
        )
        release.replace_all(
            {**lookups.as_tables(), "lookup_changes_set_aside": invalid_changes}
        )
    return merged


def replay(
    warehouse: Warehouse, raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Revalidate against the published lookups, update rejects and staging, and return the changed rows.

    Only the two lookup-dependent rules are rerun; all other reject records are preserved.
    """
    lookups = read_published_lookups(warehouse)
    old_rejects = warehouse.read("rejects")
    staging = warehouse.read("staging")
    batch_id, staged_batch_id = (
        warehouse.tables()[name].origin.get("batch_id")
        for name in ("rejects", "staging")
    )
    if batch_id != staged_batch_id:
        raise ReconciliationError(
            f"batch {batch_id} was never staged; resume its refresh instead"
        )
    rules = [rule for rule in row_rules(settings) if rule.code in LOOKUP_REASONS]
    is_lookup_reason = col("reason_code").isin(*LOOKUP_REASONS)
    record_key = [*ROW_KEY, "reason_code"]
    lookup_rejects = (
        build_violation_records(raw, rules, lookups)
        .join(
            old_rejects.filter(is_lookup_reason).select(*record_key, "rejected_at"),
            record_key,
            "left",
        )
        .withColumn("rejected_at", coalesce("rejected_at", utc_now()))
    )

    with warehouse.release(batch_id=batch_id) as release:
        release.replace(
            "rejects", old_rejects.filter(~is_lookup_reason).unionByName(lookup_rejects)
        )
        release.replace(
            "replay_outcomes",
            _diff_reject_reasons(old_rejects, release.read("rejects")),
        )
        outcomes = release.read("replay_outcomes")

        released_keys = outcomes.filter(col("outcome") == "released").select(*ROW_KEY)
        new_rows = to_typed_rows(
            raw.join(released_keys, list(ROW_KEY), "left_semi"), lookups, settings
        )
        retained_rows = exclude_rejects(
            staging, outcomes.filter(col("outcome") == "withdrawn")
        )
        updated_rows = lookups.with_stopover_count(retained_rows.drop("stopover_count"))
        release.replace(
            "staging",
            updated_rows.select(*FACT_SCHEMA).union(
                new_rows.withColumn("loaded_at", utc_now())
            ),
        )
    return outcomes


def _diff_reject_reasons(before: DataFrame, after: DataFrame) -> DataFrame:
    records = before.select(*ROW_KEY, col("reason_code").alias("before")).unionByName(
        after.select(*ROW_KEY, col("reason_code").alias("after")),
        allowMissingColumns=True,
    )
    reasons_by_row = records.groupBy(*ROW_KEY).agg(
        *[
            concat_reason_codes(collect_list(side)).alias(f"reasons_{side}")
            for side in ("before", "after")
        ]
    )
    reasons_before = col("reasons_before")
    reasons_after = col("reasons_after")
    outcome = when(reasons_after == "", "released").when(
        reasons_before == "", "withdrawn"
    )
    return reasons_by_row.filter(reasons_before != reasons_after).select(
        *ROW_KEY,
        outcome.otherwise("still_rejected").alias("outcome"),
        reasons_before,
        reasons_after,
    )


def merge_lookup_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply ``lookup_changes`` to the lookups in ``data_dir`` and return the merged entries."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("ref_airports", "ref_allowed_values", "lookup_changes")
    ]
    return merge_changes(warehouse or Warehouse.scratch(spark), *tables)


def replay_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine and stage rows using the original lookups, merge the changes, and return the replay outcomes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    valid_rows = exclude_rejects(raw, publish_rejects(warehouse, raw, lookups))
    warehouse.publish(
        "staging", to_typed_rows(valid_rows, lookups).withColumn("loaded_at", utc_now())
    )
    merge_lookup_changes(spark, data_dir, warehouse)
    return replay(warehouse, raw)


def airports_as_of_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each raw row's airports were in the lookup as of its ingestion time."""
    entries = lookup_changes.build_initial_entries(
        read_table(spark, data_dir, "ref_airports")
    )
    changes = read_table(spark, data_dir, "lookup_changes")
    return lookup_changes.lookup_airports_as_of_ingest(
        read_table(spark, data_dir, "raw_fares"), entries, changes
    )
