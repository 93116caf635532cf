"""DuckDB reference queries defining the expected output of the ``network`` jobs."""

ONWARD_CONNECTIONS = """
SELECT a.batch_id, a.raw_row_num, count(b.batch_id) AS onward_rows,
       min(b.total_fare_reported_bdt) AS cheapest_onward_bdt, min(b.departure_at) AS first_onward_at
FROM fare_history a LEFT JOIN fare_history b
  ON b.source_code = a.destination_code AND b.destination_code <> a.source_code
 AND b.departure_at BETWEEN a.arrival_at + INTERVAL 1 HOUR AND a.arrival_at + INTERVAL 6 HOUR
GROUP BY ALL"""

CHEAPEST_FARE_PATHS = """
WITH RECURSIVE legs AS (
    SELECT source_code AS a, destination_code AS b, min(total_fare_reported_bdt) AS price
    FROM fare_history WHERE a <> b AND total_fare_reported_bdt > 0 GROUP BY ALL),
walks AS (
    SELECT a, b, 1 AS legs, price::DECIMAL(18, 2) AS price FROM legs
    UNION ALL
    SELECT w.a, l.b, w.legs + 1, min(w.price + l.price) FROM walks w JOIN legs l ON l.a = w.b AND l.b <> w.a
    WHERE w.legs < (SELECT count(DISTINCT a) FROM legs) GROUP BY ALL)
SELECT a AS source_code, b AS destination_code, min(price) AS cheapest_bdt,
       arg_min(legs, (price, legs)) AS cheapest_legs, min(legs) AS fewest_legs,
       (min(price) FILTER (legs = 1))::DECIMAL(12, 2) AS direct_bdt
FROM walks GROUP BY a, b"""

# The PageRank error shrinks by the damping factor each iteration, so it is below 1e-14 after 200 iterations.
AIRPORT_IMPORTANCE = """
WITH RECURSIVE routes AS (
    SELECT source_code AS a, destination_code AS b, count(*) AS bookings FROM fare_history GROUP BY ALL),
airports AS (
    SELECT code, sum(outgoing)::BIGINT AS outgoing_bookings, sum(incoming)::BIGINT AS incoming_bookings,
           1 / count(*) OVER () AS even_share
    FROM (SELECT a AS code, bookings AS outgoing, 0 AS incoming FROM routes UNION ALL SELECT b, 0, bookings FROM routes)
    GROUP BY code),
moves AS MATERIALIZED (
    SELECT x.code AS a, y.code AS b, 0.15 * x.even_share + 0.85 * CASE WHEN x.outgoing_bookings = 0 THEN x.even_share
                                     ELSE coalesce(bookings, 0) / x.outgoing_bookings END AS chance
    FROM airports x JOIN airports y ON true LEFT JOIN routes r ON r.a = x.code AND r.b = y.code),
scores AS (
    SELECT code, 0 AS step, even_share AS score FROM airports
    UNION ALL SELECT b, step + 1, sum(score * chance) FROM scores JOIN moves ON a = code WHERE step < 200 GROUP BY ALL)
SELECT code AS airport_code, score, outgoing_bookings, incoming_bookings
FROM scores JOIN airports USING (code) WHERE step = 200"""

ROUTE_NETWORK_GROUPS = """
WITH RECURSIVE routes AS (SELECT DISTINCT source_code AS a, destination_code AS b FROM fare_history),
links AS (FROM routes UNION SELECT b, a FROM routes),
reached AS (SELECT a, a AS b FROM links UNION SELECT r.a, routes.b FROM reached r JOIN routes ON routes.a = r.b),
linked AS (SELECT a, a AS b FROM links UNION SELECT l.a, links.b FROM linked l JOIN links ON links.a = l.b),
networks AS (SELECT a AS airport_code, min(b) AS network_id, count(*) AS network_size FROM linked GROUP BY a),
round_trips AS (
    SELECT a AS airport_code, min(b) AS round_trip_id, count(*) AS round_trip_size
    FROM (FROM reached INTERSECT SELECT b, a FROM reached) GROUP BY a)
FROM networks JOIN round_trips USING (airport_code)"""
