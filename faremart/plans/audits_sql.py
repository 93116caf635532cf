"""DuckDB reference queries defining the expected output of the exact (non-approximate) jobs in ``audits``."""

from faremart.plans.shared_sql import (
    ALL_FIELDS,
    FARE,
    LOOKUP_CTES,
    bare,
    numeric,
    ratio,
    strip,
    string_list_literal,
    trim,
)
from faremart.schemas import CATEGORY_FIELDS, FIELDS


def _within_one_edit(left: str, right: str) -> str:
    """Build a predicate for an edit distance of at most one code point. DuckDB's built-in function counts bytes."""
    drop_char = "{0}[:i - 1] || {0}[i + 1:]".format
    edit_predicate = f"{drop_char(left)} IN ({right}, {drop_char(right)}) OR {drop_char(right)} = {left}"
    return f"list_bool_or([{edit_predicate} FOR i IN range(1, greatest(length({left}), length({right})) + 2)])"


RAW_COLUMN_PROFILE = f"""
SELECT batch_id, column_name, count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_rows,
       count(*) FILTER ({trim("value")} = '') AS blank_rows,
       count(*) FILTER ({trim("value")} NOT IN ('', value)) AS padded_rows,
       count(*) FILTER ({numeric("value")}) AS numeric_rows,
       count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length
FROM (SELECT batch_id, unnest({string_list_literal(FIELDS)}) AS column_name, unnest([{ALL_FIELDS}]) AS value FROM raw_fares)
GROUP BY ALL"""

CATEGORY_DOMAIN_COVERAGE = f"""
WITH {LOOKUP_CTES},
used AS (
    SELECT *, lower({trim("value")}) AS label
    FROM (SELECT batch_id, unnest({string_list_literal(CATEGORY_FIELDS)}) AS field_name,
                 unnest([{", ".join(CATEGORY_FIELDS)}]) AS value
          FROM raw_fares)),
listed AS (SELECT field AS field_name, label, true AS is_entry FROM allowed WHERE field IN {CATEGORY_FIELDS})
SELECT field_name, label, count(is_entry) > 0 AS is_listed, count(value) AS row_count,
       count(DISTINCT value) AS spellings, min(batch_id) AS first_batch_id
FROM used FULL JOIN listed USING (field_name, label) WHERE label <> '' GROUP BY ALL"""

UNKNOWN_AIRPORT_CODES = f"""
WITH {LOOKUP_CTES},
unlisted AS (
    SELECT airport_code, count(*) FILTER (is_source) AS source_rows, count(*) FILTER (NOT is_source) AS destination_rows
    FROM (SELECT upper({strip("source_code")}) AS airport_code, true AS is_source FROM raw_fares
          UNION ALL SELECT upper({strip("destination_code")}), false FROM raw_fares)
    ANTI JOIN airports ON code = airport_code WHERE airport_code IS NOT NULL GROUP BY ALL)
SELECT unlisted.*, min(code) AS suggested_code
FROM unlisted LEFT JOIN airports ON {_within_one_edit("code", "airport_code")} GROUP BY ALL"""

NEAR_DUPLICATE_ROWS = " UNION ALL ".join(
    f"""SELECT batch_id, '{field}' AS differing_field, min(raw_row_num) AS first_row_num, count(*) AS row_count,
               count(DISTINCT [{field}]) AS variants
        FROM raw_fares GROUP BY batch_id, {", ".join(other for other in FIELDS if other != field)}
        HAVING variants > 1"""
    for field in FIELDS
)

RESENT_ROWS = f"""
SELECT batch_id, raw_row_num, first_value(batch_id) OVER alike AS first_batch_id,
       first_value(raw_row_num) OVER alike AS first_row_num
FROM raw_fares WINDOW alike AS (PARTITION BY {ALL_FIELDS} ORDER BY batch_id, raw_row_num)
QUALIFY first_batch_id < batch_id"""

AIRPORT_CONSISTENCY_AUDIT = f"""
WITH entries AS (
    SELECT upper({bare("airport_code")}) AS code, {bare("airport_name")} AS listed_name,
           {strip("is_origin")} AS is_origin, {strip("is_destination")} AS is_destination
    FROM ref_airports),
uses AS (
    SELECT 'source' AS airport_role, source_code AS airport_code, source_name AS name, count(*) AS n
    FROM fare_history GROUP BY ALL
    UNION ALL SELECT 'destination', destination_code, destination_name, count(*) FROM fare_history GROUP BY ALL)
SELECT airport_role, airport_code, sum(n)::BIGINT AS bookings,
       sum(CASE WHEN EXISTS (FROM entries WHERE code = airport_code AND listed_name = name) THEN 0 ELSE n END)::BIGINT
           AS name_mismatches,
       count(*) AS spellings, first(name ORDER BY n DESC, name) AS usual_name,
       EXISTS (FROM entries WHERE code = airport_code AND regexp_full_match(
           CASE airport_role WHEN 'source' THEN is_origin ELSE is_destination END, '[+-]?0*[1-9][0-9]*'))
           AS role_allowed
FROM uses GROUP BY airport_role, airport_code"""

_GAP_MICROS = (
    "epoch_us(arrival_at) - epoch_us(departure_at) - duration_hrs * 3600000000"
)

DURATION_MISMATCHES = f"""
SELECT *, abs(gap_seconds - 3600 * round(gap_seconds / 3600)) <= 60 AS looks_like_zone_shift
FROM (SELECT batch_id, raw_row_num, source_code, destination_code,
             {ratio(_GAP_MICROS, "1000000", 0)}::BIGINT AS gap_seconds
      FROM fare_history)
WHERE abs(gap_seconds) > 60"""

AIRLINE_SPELLING_GROUPS = f"""
WITH RECURSIVE spellings AS (
    SELECT airline, count(*) AS bookings, replace(lower(airline), ' ', '') AS folded
    FROM fare_history GROUP BY airline),
links AS MATERIALIZED (
    SELECT a.airline AS one, b.airline AS other
    FROM spellings a JOIN spellings b ON {_within_one_edit("a.folded", "b.folded")}),
chains AS (FROM links UNION SELECT c.one, l.other FROM chains c JOIN links l ON c.other = l.one)
SELECT a.airline, a.bookings, first(b.airline ORDER BY b.bookings DESC, b.airline) AS canonical_airline,
       count(*) AS group_spellings, sum(b.bookings)::BIGINT AS group_bookings
FROM chains JOIN spellings a ON a.airline = one JOIN spellings b ON b.airline = other GROUP BY ALL"""

_ADJACENT_BATCHES_CTE = """
neighbours AS (
    SELECT batch_id AS later, lag(batch_id) OVER (ORDER BY batch_id) AS earlier
    FROM fare_history GROUP BY batch_id QUALIFY earlier IS NOT NULL),
compared AS (FROM neighbours JOIN fare_history ON batch_id IN (later, earlier))"""


def _distribution_distance_sql(column: str, cumulative: bool) -> str:
    window_suffix = f"ORDER BY {column}" if cumulative else f", {column}"
    shares = [
        f"sum({count_expr}) OVER (PARTITION BY later {window_suffix}) / sum({count_expr}) OVER (PARTITION BY later)"
        for count_expr in (
            "count(*) FILTER (batch_id = later)",
            "count(*) FILTER (batch_id = earlier)",
        )
    ]
    return f"""
    SELECT later AS batch_id, '{column}' AS column_name, earlier AS previous_batch_id,
           {"max(gap)" if cumulative else "sum(gap) / 2"} AS distance
    FROM (SELECT later, earlier, abs({" - ".join(shares)}) AS gap FROM compared GROUP BY later, earlier, {column})
    GROUP BY later, earlier"""


BATCH_DRIFT = f"WITH {_ADJACENT_BATCHES_CTE} " + " UNION ALL ".join(
    [
        _distribution_distance_sql(column, False)
        for column in ("airline", "travel_class", "booking_source", "seasonality")
    ]
    + [
        _distribution_distance_sql(column, True)
        for column in (FARE, "days_before_departure")
    ]
)

BATCH_CHANGES = f"""
WITH {_ADJACENT_BATCHES_CTE}
SELECT later AS batch_id, airline, count(*) FILTER (was IS NULL) AS added, count(*) FILTER (fare IS NULL) AS dropped,
       count(*) FILTER (fare > was) AS dearer, count(*) FILTER (fare < was) AS cheaper,
       count(*) FILTER (fare = was) AS unchanged
FROM (SELECT later, airline, min({FARE}) FILTER (batch_id = later) AS fare,
             min({FARE}) FILTER (batch_id = earlier) AS was
      FROM compared GROUP BY later, airline, source_code, destination_code, departure_at, travel_class)
GROUP BY ALL"""
