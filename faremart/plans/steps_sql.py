"""Reference DuckDB SQL for the expected output of the views in ``steps``."""

from faremart.operators.marts import MART_NAMES
from faremart.plans import shared_sql as shared
from faremart.plans.audits_sql import UNKNOWN_AIRPORT_CODES
from faremart.plans.shared_sql import (
    ALL_FIELDS,
    FARE,
    FINGERPRINT,
    HISTORY_MART_CTES,
    LANDING_CTES,
    LOOKUP_CTES,
    validation_ctes,
)
from faremart.schemas import (
    AMOUNT_COLUMNS,
    CATEGORY_FIELDS,
    FIELDS,
    ROUTE_KEY,
    TEXT_WIDTHS,
)


def _rule_sql(code: str) -> str:
    return f"WITH {LOOKUP_CTES} {shared.rule_violations_sql(code)}"


def _per_row_sql(*columns: str, rows: str = "raw_fares") -> str:
    return f"WITH {LOOKUP_CTES} SELECT batch_id, raw_row_num, {', '.join(columns)} FROM {rows}"


def _typed_columns_sql(*columns: str) -> str:
    return _per_row_sql(*columns, rows=f"({shared.typed_rows_sql('raw_fares')})")


CSV_TEXT_SCAN = f"""
WITH {LANDING_CTES}
SELECT file_id, count(*) AS records, sum(length(concat({ALL_FIELDS})))::BIGINT AS characters FROM landed GROUP BY ALL"""

COLUMN_MAPPING = f"""
WITH {LANDING_CTES}
SELECT file_id, column_name, count(value) AS records
FROM (SELECT file_id, unnest({shared.string_list_literal(FIELDS)}) AS column_name, unnest([{ALL_FIELDS}]) AS value FROM landed)
GROUP BY ALL"""

ROW_LINEAGE = f"WITH {LANDING_CTES} SELECT raw_row_num, file_id, {FINGERPRINT} AS fingerprint FROM one_batch"

AIRPORT_DIMENSION = f"""
WITH used AS (
    SELECT upper({shared.trim("code")}) AS code, count(*) AS uses
    FROM (SELECT unnest([source_code, destination_code]) AS code FROM raw_fares) GROUP BY ALL),
cleaned AS (
    SELECT upper({shared.strip("airport_code")}) AS airport_code, {shared.strip("airport_name")} AS airport_name,
           {shared.small_integer(shared.strip("is_origin"))} <> 0 AS is_origin,
           {shared.small_integer(shared.strip("is_destination"))} <> 0 AS is_destination
    FROM ref_airports)
SELECT cleaned.*, coalesce(uses, 0) AS uses FROM cleaned LEFT JOIN used ON code = airport_code"""

ALLOWED_VALUES_DIMENSION = f"""
WITH used AS (
    SELECT field, lower({shared.trim("label")}) AS label, count(*) AS uses
    FROM (UNPIVOT raw_fares ON {", ".join(CATEGORY_FIELDS)} INTO NAME field VALUE label) GROUP BY ALL),
cleaned AS (
    SELECT {shared.strip("field_name")} AS field_name, {shared.strip("allowed_value")} AS allowed_value,
           {shared.small_integer(shared.strip("numeric_equivalent"))} AS numeric_equivalent
    FROM ref_allowed_values)
SELECT cleaned.*, coalesce(uses, 0) AS uses
FROM cleaned LEFT JOIN used ON field = lower(field_name) AND label = lower(allowed_value)"""

DOMAIN_LOOKUP_JOIN = _per_row_sql(
    *[f"{shared.listed_label(field)} AS {field}_listed" for field in CATEGORY_FIELDS]
)
AIRPORT_LOOKUP_JOIN = _per_row_sql(
    *[f"{shared.listed_airport(field)} AS {field}_listed" for field in ROUTE_KEY]
)
STOPOVER_ENRICH_JOIN = _per_row_sql(
    "stopovers", f"{shared.STOPOVER_COUNT} AS stopover_count"
)
UNKNOWN_CODES = f"SELECT airport_code FROM ({UNKNOWN_AIRPORT_CODES})"

MISSING_REQUIRED = _rule_sql("MISSING_REQUIRED")
NON_NUMERIC_FARE = _rule_sql("NON_NUMERIC_FARE")
NEGATIVE_FARE = _rule_sql("NEGATIVE_FARE")
UNPARSEABLE_DATE = _rule_sql("UNPARSEABLE_DATE")
ARRIVAL_BEFORE_DEPARTURE = _rule_sql("ARRIVAL_BEFORE_DEPARTURE")
SELF_ROUTE = _rule_sql("SELF_ROUTE")
UNKNOWN_CATEGORY = _rule_sql("UNKNOWN_CATEGORY")
NEGATIVE_LEAD_TIME = _rule_sql("NEGATIVE_LEAD_TIME")
UNKNOWN_AIRPORT = _rule_sql("UNKNOWN_AIRPORT")
NON_NUMERIC_MEASURE = _rule_sql("NON_NUMERIC_MEASURE")
IMPLAUSIBLE_DURATION = _rule_sql("IMPLAUSIBLE_DURATION")

ROW_FINGERPRINT = _per_row_sql(f"{FINGERPRINT} AS fingerprint")
DUPLICATE_OCCURRENCE = _per_row_sql(
    "occurrence", rows=f"({shared.occurrence_numbers_sql()})"
)
DUPLICATE_ROW = _per_row_sql(
    "reason_code",
    "reason_detail",
    rows=f"({shared.occurrence_numbers_sql()}) WHERE occurrence > 1",
)

ALL_REJECT_RECORDS = f"WITH {validation_ctes()} FROM rejects"
UNION_REJECTS = (
    f"WITH {validation_ctes()} SELECT batch_id, raw_row_num, reason_code FROM rejects"
)
DISTINCT_REJECTED_KEYS = f"WITH {validation_ctes()} FROM rejected"
EXCLUDE_REJECTS_ANTI_JOIN = f"WITH {validation_ctes()} FROM clean"

REJECT_DETAIL_TEXT = f"""
WITH {validation_ctes()} SELECT reason_code, reason_detail, count(*) AS reject_records FROM rejects GROUP BY ALL"""

REJECT_PAYLOAD_JSON = f"""
WITH {validation_ctes()}
SELECT batch_id, raw_row_num, reason_code, payload_key, json_extract_string(payload, payload_key) AS raw_value
FROM (SELECT *, unnest(json_keys(payload)) AS payload_key FROM rejects)"""

REJECT_COUNTS = f"""
WITH {validation_ctes()}
SELECT count(DISTINCT (batch_id, raw_row_num)) AS rows_rejected, count(*) AS reject_records,
       count(DISTINCT reason_code) AS distinct_reasons
FROM rejects"""

NORMALIZE_TEXT = _typed_columns_sql(
    *[field for field in FIELDS if field in TEXT_WIDTHS]
)
PARSE_TIMESTAMPS = _typed_columns_sql("departure_at", "arrival_at")
PEAK_SEASON_FLAG = _typed_columns_sql("is_peak_season")
CAST_MEASURES = _typed_columns_sql("duration_hrs", "days_before_departure")
ROUND_MONEY = _typed_columns_sql(*AMOUNT_COLUMNS)
FARE_VARIANCE = _typed_columns_sql("total_fare_computed_bdt", "fare_variance_bdt")
FARE_DISCREPANCY_FLAG = _typed_columns_sql("has_fare_discrepancy")
FARE_VARIANCE_PCT = _typed_columns_sql("fare_variance_pct")

BATCH_FILTER = (
    "SELECT * FROM raw_fares WHERE batch_id = (SELECT max(batch_id) FROM raw_fares)"
)

TABLE_CONSTRAINTS = f"""
WITH {validation_ctes()} SELECT batch_id, column_name, problem, count(*) AS row_count FROM findings GROUP BY ALL"""

ROWS_PER_BATCH = (
    "SELECT batch_id, count(*) AS row_count FROM fare_history GROUP BY batch_id"
)

REGULAR_SEASON_BASELINE = f"""
WITH regular AS (FROM fare_history WHERE seasonality = 'Regular')
SELECT seasonality, count(*) AS bookings, (SELECT count(*) FROM regular) AS regular_bookings,
       sum({FARE})::DECIMAL(18, 2) AS fare_sum, (SELECT sum({FARE}) FROM regular)::DECIMAL(18, 2) AS regular_sum
FROM fare_history GROUP BY seasonality"""

BOOKINGS_BESIDE_TOTAL = """
SELECT airline, count(*) AS bookings, (SELECT count(*) FROM fare_history) AS all_bookings
FROM fare_history GROUP BY airline"""

ROUTE_RANK = f"""
WITH {HISTORY_MART_CTES} SELECT rank_position, source_code, destination_code, bookings FROM kpi_popular_routes"""

ATOMIC_PUBLISH = f"WITH {HISTORY_MART_CTES} FROM overview"

TABLE_ROW_COUNTS = f"""
WITH {HISTORY_MART_CTES}
SELECT 'fact' AS table_name, count(*) AS row_count, count(*) AS bookings FROM fact
""" + " ".join(
    f"UNION ALL SELECT '{name}', count(*), coalesce(sum(bookings), 0)::BIGINT FROM {name}"
    for name in MART_NAMES
)

GATED_REFRESH = f"""
WITH {shared.REFRESH_CTES},
outcome AS (
    SELECT CASE WHEN NOT EXISTS (FROM headers ANTI JOIN header_problems USING (file_id)) THEN 'bad_header'
                WHEN NOT EXISTS (FROM batches) THEN 'empty'
                WHEN EXISTS (FROM batches WHERE rows_rejected > 0.6 * rows_ingested) THEN 'blocked'
                WHEN NOT EXISTS (FROM fact) THEN 'failed_checks' ELSE 'published' END AS status),
sizes AS (
    SELECT 'raw' AS table_name, count(*) AS row_count FROM one_batch
    UNION ALL SELECT 'staging', count(*) FROM staging WHERE (FROM outcome) <> 'blocked'
    {" ".join(f"UNION ALL SELECT '{name}', count(*) FROM {name}" for name in ("rejects", "fact", *MART_NAMES))})
SELECT (FROM outcome) AS status, * FROM sizes"""
