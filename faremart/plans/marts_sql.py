"""DuckDB reference queries defining the expected output of the ``marts`` jobs."""

from faremart.plans.shared_sql import HISTORY_MART_CTES, LATEST_BATCH_ID

KPI_FARE_BY_AIRLINE = f"WITH {HISTORY_MART_CTES} FROM kpi_fare_by_airline"

KPI_SEASONAL_VARIATION = f"WITH {HISTORY_MART_CTES} FROM kpi_seasonal_variation"

KPI_BOOKINGS_BY_AIRLINE = f"WITH {HISTORY_MART_CTES} FROM kpi_bookings_by_airline"

KPI_POPULAR_ROUTES = f"WITH {HISTORY_MART_CTES} FROM kpi_popular_routes"

TOP_ROUTES = f"""
WITH {HISTORY_MART_CTES}
SELECT * EXCLUDE (source_name, airlines_serving) FROM kpi_popular_routes WHERE rank_position <= 8"""

KPI_LEADERBOARD = f"""
WITH {HISTORY_MART_CTES},
boards AS (
    SELECT 'airline_fare' AS board, airline AS member, avg_total_fare_bdt AS figure, bookings FROM kpi_fare_by_airline
    UNION ALL SELECT 'airline_bookings', airline, bookings, bookings FROM kpi_bookings_by_airline
    UNION ALL SELECT 'season_premium', seasonality, vs_regular_pct, bookings FROM kpi_seasonal_variation)
SELECT board, member, (row_number() OVER (PARTITION BY board ORDER BY figure DESC, member))::INTEGER AS rank_position,
       figure::DECIMAL(18, 3) AS metric, bookings
FROM boards"""

_MART_COUNTS = """
(SELECT count(*) FROM fare_history) AS fact_rows, count(DISTINCT airline) AS fare_mart_rows,
count(DISTINCT seasonality) AS season_mart_rows, count(DISTINCT airline) AS bookings_mart_rows,
count(DISTINCT (source_code, destination_code)) AS route_mart_rows, count(*) AS booked"""

KPI_RECONCILIATION = f"""
SELECT *, CASE booked WHEN 0 THEN 'empty_table' WHEN fact_rows THEN 'ok' ELSE 'booking_sum' END AS verdict
FROM (SELECT 'fresh' AS scenario, {_MART_COUNTS} FROM fare_history
      UNION ALL SELECT 'stale', {_MART_COUNTS} FROM fare_history WHERE batch_id < {LATEST_BATCH_ID})"""

INCREMENTAL_ROUTE_MART = f"""
WITH {HISTORY_MART_CTES},
earlier AS (
    SELECT source_code, destination_code,
           (row_number() OVER (ORDER BY count(*) DESC, source_code, destination_code))::INTEGER AS previous_rank
    FROM fare_history WHERE batch_id < {LATEST_BATCH_ID} GROUP BY source_code, destination_code)
SELECT source_code, destination_code, bookings, avg_total_fare_bdt, airlines_serving, rank_position, previous_rank
FROM kpi_popular_routes LEFT JOIN earlier USING (source_code, destination_code)"""
