"""Views of individual refresh steps, for debugging why a row was rejected or how a metric was computed.

Each view applies one operator to a whole table, and adds no logic of its own.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    from_json,
    length,
    lit,
    when,
    zeroifnull,
)

from faremart.errors import RefreshError
from faremart.functions.digests import fingerprint
from faremart.functions.text import (
    normalize_airport_code,
    normalize_label,
    matches_fully,
)
from faremart.operators import (
    duplicates,
    gates,
    marts,
    profiling,
    quarantine,
    rules,
    staging,
)
from faremart.operators.batches import get_latest_batch_ids
from faremart.plans.marts import publish_all_marts
from faremart.plans.refresh import Refresh, mart_overview, table_inventory
from faremart.schemas import (
    AMOUNT_COLUMNS,
    CATEGORY_FIELDS,
    FIELDS,
    MONEY_TOTAL_TYPE,
    RAW_AMOUNT_COLUMNS,
    ROUTE_KEY,
    ROW_KEY,
)
from faremart.settings import NUMBER_PATTERN, RELAXED_SETTINGS, Settings
from faremart.sources.archive import (
    read_archived_delivery,
    archived_file_id,
    restored_extracts,
)
from faremart.sources.lookups import read_raw_with_lookups, read_lookups
from faremart.sources.scratch import materialize
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Warehouse

# Landing


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and field characters in each accepted CSV file."""
    char_count = F.sum(length(concat_ws("", *FIELDS)))
    by_file = (
        read_archived_delivery(spark, data_dir)
        .records()
        .groupBy(col("extract").alias("file_id"))
    )
    return by_file.agg(count("*").alias("records"), char_count.alias("characters"))


def column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per accepted file and landing column. Missing headers and short records yield nulls."""
    by_file = (
        read_archived_delivery(spark, data_dir)
        .records()
        .groupBy(col("extract").alias("file_id"))
    )
    non_null_counts = by_file.agg(*[count(field).alias(field) for field in FIELDS])
    return non_null_counts.unpivot("file_id", list(FIELDS), "column_name", "records")


def row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's number, source file and fingerprint when all files are ingested as one batch."""
    records = read_archived_delivery(spark, data_dir).records(as_one_batch=True)
    return records.select(
        "raw_row_num",
        col("extract").alias("file_id"),
        fingerprint(FIELDS).alias("fingerprint"),
    )


# Lookups


def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed airport lookup with each airport's usage count in the raw data."""
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    by_code = profiling.value_counts(raw, ROUTE_KEY).groupBy(
        normalize_airport_code("value").alias("airport_code")
    )
    return lookups.airports.join(
        by_code.agg(F.sum("count").alias("uses")), "airport_code", "left"
    ).fillna({"uses": 0})


def allowed_values_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed allowed-values lookup with each value's usage count in the raw data."""
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    by_label = profiling.value_counts(raw, CATEGORY_FIELDS).groupBy(
        "column_name", normalize_label("value").alias("label")
    )
    join_condition = expr(
        "lower(field_name) = column_name AND lower(allowed_value) = label"
    )
    joined = lookups.allowed_values.join(
        by_label.agg(F.sum("count").alias("uses")), join_condition, "left"
    )
    return joined.drop("column_name", "label").fillna({"uses": 0})


def domain_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of each raw row's three category labels are allowed values."""
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    return lookups.match(raw, CATEGORY_FIELDS).select(
        *ROW_KEY, *[f"{name}_listed" for name in CATEGORY_FIELDS]
    )


def airport_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw row's source and destination exist in the airport lookup."""
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    return lookups.match(raw, ROUTE_KEY).select(
        *ROW_KEY, *[f"{name}_listed" for name in ROUTE_KEY]
    )


def stopover_enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stopover count for each raw row's stopovers label."""
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    return lookups.with_stopover_count(raw).select(
        *ROW_KEY, "stopovers", "stopover_count"
    )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and destination codes that are missing from the airport lookup."""
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    return profiling.find_unknown_airports(raw, lookups.airports).select("airport_code")


# Individual validation rules


def _get_rule_violations(spark: SparkSession, data_dir: str, code: str) -> DataFrame:
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    return quarantine.build_violation_records(
        raw, [rule for rule in rules.row_rules() if rule.code == code], lookups
    )


def missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows with a blank field."""
    return _get_rule_violations(spark, data_dir, "MISSING_REQUIRED")


def non_numeric_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows with a non-numeric amount."""
    return _get_rule_violations(spark, data_dir, "NON_NUMERIC_FARE")


def negative_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows where all amounts are numeric and at least one is negative."""
    return _get_rule_violations(spark, data_dir, "NEGATIVE_FARE")


def unparseable_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows with an invalid departure or arrival timestamp."""
    return _get_rule_violations(spark, data_dir, "UNPARSEABLE_DATE")


def arrival_before_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows where arrival is at or before departure."""
    return _get_rule_violations(spark, data_dir, "ARRIVAL_BEFORE_DEPARTURE")


def self_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows with the same source and destination."""
    return _get_rule_violations(spark, data_dir, "SELF_ROUTE")


def unknown_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows with a category label that is not an allowed value."""
    return _get_rule_violations(spark, data_dir, "UNKNOWN_CATEGORY")


def negative_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows with a negative booking lead time."""
    return _get_rule_violations(spark, data_dir, "NEGATIVE_LEAD_TIME")


def unknown_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows with an airport code that is missing from the lookup."""
    return _get_rule_violations(spark, data_dir, "UNKNOWN_AIRPORT")


def non_numeric_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows with a non-numeric duration or lead time."""
    return _get_rule_violations(spark, data_dir, "NON_NUMERIC_MEASURE")


def implausible_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows whose duration is non-positive or exceeds the plausible maximum."""
    return _get_rule_violations(spark, data_dir, "IMPLAUSIBLE_DURATION")


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw row's fingerprint."""
    return read_table(spark, data_dir, "raw_fares").select(
        *ROW_KEY, fingerprint(FIELDS).alias("fingerprint")
    )


def duplicate_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the occurrences of identical raw rows within each batch."""
    return duplicates.number_occurrences(
        read_table(spark, data_dir, "raw_fares")
    ).select(*ROW_KEY, "occurrence")


def duplicate_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reject records for rows that duplicate an earlier row in the same batch."""
    duplicate_rejects = duplicates.build_duplicate_rejects(
        read_table(spark, data_dir, "raw_fares")
    )
    return duplicate_rejects.select(*ROW_KEY, "reason_code", "reason_detail")


# Reject records


def all_reject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reject records in full, without publishing them."""
    return quarantine.reject_records(*read_raw_with_lookups(spark, data_dir))


def union_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each rule family separately and union the rejects. The result must match applying all rules at once."""
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    family_rejects = [
        quarantine.build_violation_records(raw, family, lookups)
        for family in rules.rule_families()
    ]
    reject_dfs = [
        records.select(*ROW_KEY, "reason_code")
        for records in (*family_rejects, duplicates.build_duplicate_rejects(raw))
    ]
    return reduce(DataFrame.union, reject_dfs)


def reject_detail_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reject records by reason and detail message. A recurring bad value shows up as one frequent message."""
    records = all_reject_records(spark, data_dir)
    return records.groupBy("reason_code", "reason_detail").agg(
        count("*").alias("reject_records")
    )


def reject_payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each reject record's JSON payload into one row per key and raw value."""
    payload_entries = explode(from_json("payload", "map<string, string>")).alias(
        "payload_key", "raw_value"
    )
    return all_reject_records(spark, data_dir).select(
        *ROW_KEY, "reason_code", payload_entries
    )


def distinct_rejected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per rejected row, with all its reason codes."""
    return quarantine.reasons_per_row(all_reject_records(spark, data_dir))


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows, reject records and distinct reasons across all batches."""
    by_reason = quarantine.count_by_reason(
        quarantine.tally(*read_raw_with_lookups(spark, data_dir), []), []
    )
    return by_reason.filter(col("reason_code") != "").agg(
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in ("rows_rejected", "reject_records")
        ],
        count("*").alias("distinct_reasons"),
    )


def exclude_rejects_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have no reject record, before type conversion."""
    raw = read_table(spark, data_dir, "raw_fares")
    rejected_keys = materialize(all_reject_records(spark, data_dir).select(*ROW_KEY))
    return quarantine.exclude_rejects(raw, rejected_keys).select(*raw.columns)


# Type conversion


def _select_derived_columns(
    df: DataFrame, columns: dict[str, Column], *selected_names: str
) -> DataFrame:
    return df.select(
        *ROW_KEY, *[columns[name].alias(name) for name in selected_names or columns]
    )


def _read_with_invalid_numbers_nulled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows, replacing amounts and measures that fail the numeric format check with null."""
    fields = (*RAW_AMOUNT_COLUMNS, "duration_hrs", "days_before_departure")
    numeric_columns = {
        field: when(matches_fully(field, NUMBER_PATTERN), col(field))
        for field in fields
    }
    return read_table(spark, data_dir, "raw_fares").withColumns(numeric_columns)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's text columns, normalized for staging."""
    return _select_derived_columns(
        read_table(spark, data_dir, "raw_fares"), staging.text_columns()
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's departure and arrival timestamps; invalid values become null."""
    return _select_derived_columns(
        read_table(spark, data_dir, "raw_fares"), staging.time_columns()
    )


def peak_season_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw row is in a peak season."""
    return _select_derived_columns(
        read_table(spark, data_dir, "raw_fares"),
        {"is_peak_season": staging.is_peak_season()},
    )


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw row's duration and lead time; values that do not fit the target type become null."""
    return _select_derived_columns(
        _read_with_invalid_numbers_nulled(spark, data_dir), staging.measure_columns()
    )


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each raw row's base fare, tax and total to two decimal places."""
    return _select_derived_columns(
        _read_with_invalid_numbers_nulled(spark, data_dir),
        staging.fare_columns(),
        *AMOUNT_COLUMNS,
    )


def fare_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's computed total (base plus tax) and variance (reported minus computed total)."""
    columns = ("total_fare_computed_bdt", "fare_variance_bdt")
    return _select_derived_columns(
        _read_with_invalid_numbers_nulled(spark, data_dir),
        staging.fare_columns(),
        *columns,
    )


def fare_discrepancy_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw row's total differs from base plus tax by more than the tolerance."""
    return _select_derived_columns(
        _read_with_invalid_numbers_nulled(spark, data_dir),
        staging.fare_columns(),
        "has_fare_discrepancy",
    )


def fare_variance_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw row's fare variance as a percentage of base plus tax."""
    return _select_derived_columns(
        _read_with_invalid_numbers_nulled(spark, data_dir),
        staging.fare_columns(),
        "fare_variance_pct",
    )


def batch_filter(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return the raw rows for one run, defaulting to the latest. The filter is pushed down to the scan."""
    raw = read_table(spark, data_dir, "raw_fares")
    return raw.filter(
        col("batch_id").isin(get_latest_batch_ids(raw) if run_id is None else [run_id])
    )


def table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate storage constraints, by batch, column and violation type."""
    violations = gates.find_storage_violations(
        staging.staged_rows(*read_raw_with_lookups(spark, data_dir))
    )
    return violations.groupBy("batch_id", "column_name", "problem").agg(
        count("*").alias("row_count")
    )


# Marts and publishing


def _read_history_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.stored_fares_to_cells(read_table(spark, data_dir, "fare_history"))


def rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``fare_history`` rows in each batch."""
    return (
        read_table(spark, data_dir, "fare_history")
        .groupBy("batch_id")
        .agg(count("*").alias("row_count"))
    )


def regular_season_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sums and counts used to compute each season's premium over the regular season."""
    seasons = marts.with_regular_season_baseline(
        marts.aggregate_cells(_read_history_cells(spark, data_dir), ["seasonality"]),
        "Regular",
    )
    sums = [col(name).cast(MONEY_TOTAL_TYPE) for name in ("fare_sum", "regular_sum")]
    return seasons.select("seasonality", "bookings", "regular_bookings", *sums)


def bookings_beside_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-airline and overall booking counts used to compute market share."""
    airlines = marts.aggregate_cells(_read_history_cells(spark, data_dir), ["airline"])
    return marts.with_total_bookings(airlines).select(
        "airline", "bookings", "all_bookings"
    )


def route_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by booking count."""
    return marts.popular_routes(_read_history_cells(spark, data_dir)).select(
        "rank_position", *ROUTE_KEY, "bookings"
    )


def atomic_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Atomically publish all four marts from ``fare_history`` and return an overview of the published data."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_all_marts(warehouse, _read_history_cells(spark, data_dir))
    return mart_overview(warehouse)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count and booking count for reconciliation."""
    published = publish_all_marts(
        Warehouse.scratch(spark), _read_history_cells(spark, data_dir)
    )
    return gates.count_table_rows(
        {"fact": read_table(spark, data_dir, "fare_history"), **published}
    )


def gated_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = RELAXED_SETTINGS
) -> DataFrame:
    """Run a refresh from all archived deliveries and return its status and per-table row counts."""
    warehouse = Warehouse.scratch(spark)
    status = "published"
    run = Refresh(warehouse, "gated_refresh", read_lookups(spark, data_dir), settings)
    try:
        with restored_extracts(spark, data_dir) as extract_dir:
            run.from_csv(extract_dir, archived_file_id)
    except RefreshError as error:
        status = error.status
    inventory = table_inventory(
        warehouse, ("raw", "rejects", "staging", "fact", *marts.MART_NAMES)
    )
    return inventory.select(lit(status).alias("status"), "table_name", "row_count")
