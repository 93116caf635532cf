"""DuckDB reference queries defining the expected output of the jobs in ``corrections``."""

from faremart.plans.shared_sql import (
    CORRECTION_CTES,
    FARE,
    HAS_FARE_DISCREPANCY,
    LATEST_BATCH_ID,
)
from faremart.schemas import AMOUNT_COLUMNS

_AMOUNT_COLUMNS = ", ".join(AMOUNT_COLUMNS)

MERGE_FARE_CORRECTIONS = f"""
WITH {CORRECTION_CTES}
SELECT batch_id, raw_row_num, {_AMOUNT_COLUMNS}, corrections AS updates_applied, {HAS_FARE_DISCREPANCY} AS has_fare_discrepancy
FROM corrected"""

FARE_VERSIONS = f"""
WITH {CORRECTION_CTES},
steps AS (
    SELECT batch_id, raw_row_num, {_AMOUNT_COLUMNS} FROM fare_history
    UNION ALL BY NAME FROM usable SEMI JOIN fare_history USING (batch_id, raw_row_num))
SELECT batch_id, raw_row_num, (row_number() OVER so_far - 1)::INTEGER AS version_no, correction_id,
       corrected_at AS valid_from, lead(corrected_at) OVER so_far AS valid_to,
       {", ".join(f"last_value({amount} IGNORE NULLS) OVER so_far AS {amount}" for amount in AMOUNT_COLUMNS)}
FROM steps WINDOW so_far AS (PARTITION BY batch_id, raw_row_num ORDER BY corrected_at NULLS FIRST, correction_id)
QUALIFY count(*) FILTER (change_type = 'delete') OVER so_far = 0"""

RESTATE_AIRLINE_MART = f"""
WITH {CORRECTION_CTES},
earlier AS (SELECT airline, count(*) AS n, sum({FARE}) AS total, count(*) FILTER ({HAS_FARE_DISCREPANCY}) AS flagged
            FROM fare_history GROUP BY airline),
later AS (SELECT airline, count(*) AS n, sum({FARE}) AS total, count(*) FILTER ({HAS_FARE_DISCREPANCY}) AS flagged,
                 min({FARE}) AS min_after_bdt, max({FARE}) AS max_after_bdt
          FROM corrected GROUP BY airline)
SELECT airline, earlier.n AS bookings_before, earlier.total::DECIMAL(18, 2) AS total_before_bdt,
       earlier.flagged AS discrepancies_before, coalesce(later.n, 0) AS bookings_after,
       coalesce(later.total, 0)::DECIMAL(18, 2) AS total_after_bdt, coalesce(later.flagged, 0) AS discrepancies_after,
       min_after_bdt, max_after_bdt
FROM earlier LEFT JOIN later USING (airline)"""

PARTITIONED_FACT_RELOAD = f"""
WITH {CORRECTION_CTES}
SELECT date_trunc('month', departure_at)::DATE AS departure_month, count(*) AS bookings,
       sum({FARE})::DECIMAL(18, 2) AS total_fare_bdt, count(DISTINCT batch_id) AS batches,
       count(corrections) AS reloaded_rows
FROM (FROM fare_history WHERE batch_id < {LATEST_BATCH_ID}
      UNION ALL BY NAME FROM corrected WHERE batch_id = {LATEST_BATCH_ID})
GROUP BY ALL"""

UPSERT_LATEST_FARES = f"""
SELECT airline, source_code, destination_code, departure_at, travel_class, batch_id, raw_row_num, {FARE},
       min({FARE}) OVER offer AS lowest_fare_bdt
FROM fare_history WINDOW offer AS (PARTITION BY airline, source_code, destination_code, departure_at, travel_class)
QUALIFY row_number() OVER (offer ORDER BY loaded_at DESC, batch_id DESC, raw_row_num DESC) = 1"""
