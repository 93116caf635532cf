"""DuckDB reference queries defining the expected output of the ``pricing`` reports."""

from faremart.plans.shared_sql import FARE, HAS_FARE_DISCREPANCY, mean, premium, ratio

_MARKET_KEY = "source_code, destination_code, travel_class"
_NORMALIZED_FARES_CTE = """
fares AS (
    SELECT * REPLACE (lower(travel_class) AS travel_class, lower(seasonality) AS seasonality,
                      lower(booking_source) AS booking_source)
    FROM fare_history)"""

MARKUP_PATTERNS = f"""
WITH {_NORMALIZED_FARES_CTE},
flagged AS (
    SELECT *, base_fare_bdt + tax_surcharge_bdt AS expected, {FARE} - expected AS variance,
           (CASE WHEN expected > 0 THEN {ratio("variance * 10000", "expected * 100", 1)} ELSE 0 END)::DECIMAL(18, 1)
               AS variance_pct
    FROM fares WHERE {HAS_FARE_DISCREPANCY})
SELECT booking_source, variance_pct, count(*) AS flagged_rows, count(DISTINCT airline) AS airlines,
       sum(variance)::DECIMAL(18, 2) AS variance_bdt,
       count(*) / sum(count(*)) OVER (PARTITION BY booking_source) AS share_of_flagged
FROM flagged GROUP BY booking_source, variance_pct"""

FARE_CUBE = f"""
SELECT grouping(airline, travel_class, seasonality)::INTEGER AS grouping_level, airline, travel_class, seasonality,
       count(*) AS bookings, {mean(FARE)} AS avg_total_fare_bdt,
       count(DISTINCT (source_code, destination_code)) AS routes, count(*) FILTER ({HAS_FARE_DISCREPANCY}) AS discrepancy_rows
FROM fare_history GROUP BY CUBE (airline, travel_class, seasonality) HAVING count(*) > 0"""

_SORTED_MARKETS_CTE = f"""
markets AS (SELECT {_MARKET_KEY}, count(*) AS n, list_sort(list({FARE})) AS sorted FROM fares GROUP BY ALL)"""

ROUTE_FARE_PERCENTILES = f"""
WITH {_NORMALIZED_FARES_CTE}, {_SORTED_MARKETS_CTE}
SELECT {_MARKET_KEY}, n AS bookings, sorted[(n + 9) // 10] AS p10_bdt, sorted[(n + 1) // 2] AS p50_bdt,
       sorted[(9 * n + 9) // 10] AS p90_bdt
FROM markets"""

FARE_OUTLIERS = f"""
WITH {_NORMALIZED_FARES_CTE}, {_SORTED_MARKETS_CTE}
SELECT batch_id, raw_row_num, {FARE}, median_fare_bdt, n AS peer_rows,
       CASE WHEN {FARE} > median_fare_bdt THEN 'high' ELSE 'low' END AS direction
FROM fares JOIN (SELECT {_MARKET_KEY}, n, sorted[(n + 1) // 2] AS median_fare_bdt FROM markets) USING ({_MARKET_KEY})
WHERE n >= 3 AND median_fare_bdt > 0 AND ({FARE} > 4 * median_fare_bdt OR 4 * {FARE} < median_fare_bdt)"""

ROUTE_SEASON_PREMIUM = f"""
WITH {_NORMALIZED_FARES_CTE},
seasons AS (SELECT {_MARKET_KEY}, seasonality, count(*) AS n, sum({FARE}) AS total, {mean(FARE)} AS mean
            FROM fares GROUP BY {_MARKET_KEY}, seasonality)
SELECT {_MARKET_KEY}, s.seasonality, s.n AS bookings, coalesce(r.n, 0) AS regular_bookings, s.mean AS avg_total_fare_bdt,
       ({premium("s.total", "s.n", "r.total", "r.n")})::DECIMAL(20, 3) AS vs_regular_pct
FROM seasons s LEFT JOIN (FROM seasons WHERE seasonality = 'regular') r USING ({_MARKET_KEY})
WHERE s.seasonality <> 'regular'"""

SEASON_CALENDAR = f"""
WITH {_NORMALIZED_FARES_CTE},
dates AS (
    SELECT departure_at::DATE AS day, seasonality AS season FROM fares GROUP BY day, season
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, season) = 1),
periods AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (ORDER BY day) AS period
    FROM (SELECT *, EXISTS (FROM dates b WHERE b.day = a.day - 1 AND b.season = a.season) AS continues FROM dates a))
SELECT min(day) AS first_date, max(day) AS last_date, season AS seasonality, count(*) AS bookings,
       count(*) FILTER (fares.seasonality <> season) AS other_label_rows
FROM fares JOIN periods ON departure_at::DATE = day GROUP BY period, season"""

LEAD_TIME_CURVE = f"""
WITH {_NORMALIZED_FARES_CTE}
SELECT travel_class, days_before_departure, count(*) AS bookings, avg(relative) AS relative_fare,
       sum(count(*)) OVER (PARTITION BY travel_class ORDER BY days_before_departure DESC)
           / sum(count(*)) OVER (PARTITION BY travel_class) AS booked_share
FROM (SELECT *, {FARE}::DOUBLE / avg({FARE}::DOUBLE) OVER (PARTITION BY {_MARKET_KEY}) AS relative
      FROM fares WHERE {FARE} > 0)
GROUP BY travel_class, days_before_departure"""

ROUTE_COMPETITION = f"""
SELECT source_code, destination_code, count(*)::INTEGER AS airlines_serving, sum(share * share) AS concentration,
       first(airline ORDER BY share DESC, airline) AS leading_airline, max(share) AS leading_share,
       first(airline ORDER BY mean, airline) AS cheapest_airline, min(mean) AS cheapest_avg_bdt
FROM (SELECT source_code, destination_code, airline, {mean(FARE)} AS mean,
             count(*) / sum(count(*)) OVER (PARTITION BY source_code, destination_code) AS share
      FROM fare_history GROUP BY source_code, destination_code, airline)
GROUP BY ALL"""

MONTHLY_FARE_INDEX = f"""
WITH {_NORMALIZED_FARES_CTE},
cells AS (
    SELECT [{_MARKET_KEY}] AS market, date_trunc('month', departure_at)::DATE AS departure_month, count(*) AS n,
           avg({FARE}::DOUBLE) AS price
    FROM fares WHERE {FARE} > 0 GROUP BY ALL)
SELECT a.departure_month, months_back, count(b.n) AS matched_cells,
       sum(b.n * a.price) / sum(b.n * b.price) AS fare_index
FROM (SELECT *, unnest([1, 12]) AS months_back FROM cells) a
LEFT JOIN cells b ON a.market = b.market AND b.departure_month = a.departure_month - to_months(months_back)
GROUP BY ALL"""

ROLLING_ROUTE_FARES = f"""
SELECT source_code, destination_code, departure_date,
       count(*) FILTER (departure_at::DATE = departure_date) AS bookings, count(*) AS bookings_28d,
       {mean(FARE)} AS avg_fare_28d_bdt, count(DISTINCT airline) AS airlines_28d
FROM (SELECT DISTINCT source_code, destination_code, departure_at::DATE AS departure_date FROM fare_history)
JOIN fare_history USING (source_code, destination_code)
WHERE departure_at::DATE BETWEEN departure_date - 27 AND departure_date
GROUP BY source_code, destination_code, departure_date"""
