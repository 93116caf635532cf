"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules define simple reference queries for the jobs of the same name. Jobs never run these queries;
tests compare the two outputs. Exact division uses 128-bit integers because DuckDB divides in floating point.
"""

from faremart.schemas import (
    HEADER_TO_FIELD,
    FIELDS,
    REQUIRED_HEADERS,
    TEXT_WIDTHS,
    TYPED_SCHEMA,
)

ALL_FIELDS = ", ".join(FIELDS)
FARE = "total_fare_reported_bdt"
HAS_FARE_DISCREPANCY = f"abs({FARE} - base_fare_bdt - tax_surcharge_bdt) > 0.01"
FINGERPRINT = (
    "md5(concat_ws(chr(31), "
    + ", ".join(f"coalesce({field}, chr(30))" for field in FIELDS)
    + "))"
)


def string_list_literal(values) -> str:
    """Build a SQL list literal from strings, which must not contain single quotes."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def bare(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    whitespace_pattern = r"[\pZ\t-\r\x{85}]+"
    return f"regexp_replace({text}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def strip(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace and converts an empty result to null."""
    return f"nullif({bare(text)}, '')"


def trim(text: str) -> str:
    """Return SQL that trims leading and trailing spaces."""
    return f"trim({text}, ' ')"


def blank(text: str) -> str:
    """Return SQL that checks whether a string is null, empty or only spaces."""
    return f"(coalesce({trim(text)}, '') = '')"


def numeric(text: str) -> str:
    """Return SQL that checks whether the entire string is a plain decimal number."""
    return f"coalesce(regexp_full_match({text}, '[+-]?[0-9]+([.][0-9]+)?'), false)"


def small_integer(text: str) -> str:
    """Return SQL that parses an optionally signed integer as a smallint, or null if invalid or out of range."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS SMALLINT) END"


def real_time(text: str) -> str:
    """Return SQL that parses a timestamp in the feed's exact format, or null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001' THEN try_cast({text} AS TIMESTAMP) END"


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL that divides two integers, rounding half away from zero to ``scale`` decimal places."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"({denominator})::HUGEINT"
    unscaled = f"sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) * {10**scale} + abs({divisor})) // (2 * abs({divisor})))"
    return f"(({unscaled})::DECIMAL(30, 0) * {10**-scale:.{scale}f})"


def mean(amount: str, over_clause: str = "") -> str:
    """Return SQL for the mean of an amount, rounded once to two decimal places."""
    return f"{ratio(f'sum({amount}) {over_clause} * 100', f'count(*) {over_clause} * 100', 2)}::DECIMAL(12, 2)"


def premium(
    total: str, row_count: str, baseline_total: str, baseline_count: str
) -> str:
    """Return SQL for a mean's percentage difference from a baseline mean, or 0 if the baseline is null or zero."""
    scaled_diff = f"100 * (({total} * 100)::HUGEINT * {baseline_count} - ({baseline_total} * 100)::HUGEINT * {row_count})"
    return f"CASE WHEN {baseline_total} <> 0 THEN {ratio(scaled_diff, f'({baseline_total} * 100)::HUGEINT * {row_count}', 3)} ELSE 0 END"


LOOKUP_CTES = f"""
airports AS (SELECT upper({strip("airport_code")}) AS code FROM ref_airports),
allowed AS (
    SELECT lower({strip("field_name")}) AS field, lower({strip("allowed_value")}) AS label,
           min({small_integer(strip("numeric_equivalent"))}) AS number
    FROM ref_allowed_values GROUP BY ALL)"""


def listed_airport(code: str) -> str:
    """Return SQL that checks whether a raw airport code exists in the ``airports`` CTE."""
    return f"EXISTS (FROM airports WHERE code = upper({trim(code)}))"


def listed_label(field: str) -> str:
    """Return SQL that checks whether a raw category value exists in the ``allowed`` CTE."""
    return f"EXISTS (FROM allowed WHERE field = '{field}' AND label = lower({trim(field)}))"


STOPOVER_COUNT = f"(SELECT number FROM allowed WHERE field = 'stopovers' AND label = lower({trim('stopovers')}))"


def _is_negative(text: str) -> str:
    return f"coalesce(try_cast({text} AS DECIMAL(38, 10)) < 0, {text} LIKE '-%')"


def _concat_matching_messages(checks) -> str:
    return (
        "concat_ws(',', "
        + ", ".join(
            f"CASE WHEN {condition} THEN {message} END" for condition, message in checks
        )
        + ")"
    )


_FARE_FIELDS = {
    "base": "base_fare_bdt",
    "tax": "tax_surcharge_bdt",
    "total": "total_fare_bdt",
}
_ROUTE_FIELDS = {"source": "source_code", "destination": "destination_code"}
_TIMESTAMP_FIELDS = {"departure": "departure_datetime", "arrival": "arrival_datetime"}
_LABEL_FIELDS = {
    "class": "travel_class",
    "stopovers": "stopovers",
    "seasonality": "seasonality",
}
_MEASURE_FIELDS = {name: name for name in ("duration_hrs", "days_before_departure")}
_ALL_NUMERIC = " AND ".join(map(numeric, _FARE_FIELDS.values()))
_BOTH_CODES_PRESENT = f"NOT {blank('source_code')} AND NOT {blank('destination_code')}"
_DEPARTURE, _ARRIVAL = map(real_time, _TIMESTAMP_FIELDS.values())

# Maps each reason code to (violation condition, detail expression, payload fields).
ROW_RULES = {
    "MISSING_REQUIRED": (
        " OR ".join(map(blank, FIELDS)),
        _concat_matching_messages((blank(field), f"'{field}'") for field in FIELDS),
        {"airline": "airline", **_ROUTE_FIELDS, **_FARE_FIELDS},
    ),
    "NON_NUMERIC_FARE": (
        f"NOT ({_ALL_NUMERIC})",
        _concat_matching_messages(
            (f"NOT {numeric(field)}", f"'{field}'") for field in _FARE_FIELDS.values()
        ),
        _FARE_FIELDS,
    ),
    "NEGATIVE_FARE": (
        f"{_ALL_NUMERIC} AND ({' OR '.join(map(_is_negative, _FARE_FIELDS.values()))})",
        "format('base={} tax={} total={}', base_fare_bdt, tax_surcharge_bdt, total_fare_bdt)",
        _FARE_FIELDS,
    ),
    "UNPARSEABLE_DATE": (
        f"{_DEPARTURE} IS NULL OR {_ARRIVAL} IS NULL",
        "'departure=' || coalesce(departure_datetime, '<null>') || ' arrival=' || coalesce(arrival_datetime, '<null>')",
        _TIMESTAMP_FIELDS,
    ),
    "ARRIVAL_BEFORE_DEPARTURE": (
        f"{_ARRIVAL} <= {_DEPARTURE}",
        "departure_datetime || ' -> ' || arrival_datetime",
        _TIMESTAMP_FIELDS,
    ),
    "SELF_ROUTE": (
        f"{_BOTH_CODES_PRESENT} AND upper({trim('source_code')}) = upper({trim('destination_code')})",
        "source_code || ' -> ' || destination_code",
        _ROUTE_FIELDS,
    ),
    "UNKNOWN_AIRPORT": (
        f"{_BOTH_CODES_PRESENT} AND NOT ({' AND '.join(map(listed_airport, _ROUTE_FIELDS.values()))})",
        _concat_matching_messages(
            (f"NOT {listed_airport(field)}", f"'{key}=' || {field}")
            for key, field in _ROUTE_FIELDS.items()
        ),
        _ROUTE_FIELDS,
    ),
    "UNKNOWN_CATEGORY": (
        f"NOT ({' AND '.join(map(listed_label, _LABEL_FIELDS.values()))})",
        _concat_matching_messages(
            (f"NOT {listed_label(field)}", f"'{key}=' || {field}")
            for key, field in _LABEL_FIELDS.items()
        ),
        _LABEL_FIELDS,
    ),
    "NON_NUMERIC_MEASURE": (
        f"NOT ({' AND '.join(map(numeric, _MEASURE_FIELDS))})",
        _concat_matching_messages(
            (f"NOT {numeric(field)}", f"'{field}=' || {field}")
            for field in _MEASURE_FIELDS
        ),
        _MEASURE_FIELDS,
    ),
    "NEGATIVE_LEAD_TIME": (
        f"{numeric('days_before_departure')} AND {_is_negative('days_before_departure')}",
        "'days_before_departure=' || days_before_departure",
        {"days_before_departure": "days_before_departure"},
    ),
    "IMPLAUSIBLE_DURATION": (
        f"""{numeric("duration_hrs")}
            AND NOT coalesce(try_cast(duration_hrs AS DECIMAL(38, 10)) BETWEEN 0.0000000001 AND 48, false)""",
        "'duration_hrs=' || duration_hrs || ' (expected > 0 and <= 48.0)'",
        {"duration_hrs": "duration_hrs"},
    ),
}


def rule_violations_sql(*codes: str, raw: str = "raw_fares") -> str:
    """Build a query that returns the reject records for the given row-level rules."""
    queries = []
    for code in codes:
        condition, detail, payload_fields = ROW_RULES[code]
        payload = ", ".join(
            f"'{key}', {field}" for key, field in payload_fields.items()
        )
        queries.append(
            f"""SELECT batch_id, raw_row_num, '{code}' AS reason_code, {detail} AS reason_detail,
                       json_object({payload})::VARCHAR AS payload
                FROM {raw} WHERE {condition}"""
        )
    return " UNION ALL ".join(queries)


def occurrence_numbers_sql(raw: str = "raw_fares") -> str:
    """Build a query that numbers the occurrences of identical rows within each batch."""
    return f"""
    SELECT *, row_number() OVER copies AS occurrence, min(raw_row_num) OVER copies AS first_row_num,
           'DUPLICATE_ROW' AS reason_code, 'occurrence #' || occurrence || ' of an identical row' AS reason_detail
    FROM {raw} WINDOW copies AS (PARTITION BY batch_id, {ALL_FIELDS} ORDER BY raw_row_num)"""


def typed_rows_sql(source_table: str, tolerance: str = "0.01") -> str:
    """Build a query that converts raw rows to the 25 typed columns, plus ``gap`` (unrounded absolute fare variance)."""

    def parse_decimal(field: str, data_type: str = "DECIMAL(20, 10)") -> str:
        return f"CASE WHEN {numeric(field)} THEN try_cast({field} AS {data_type}) END"

    def to_money(amount: str) -> str:
        return f"try_cast(round(({amount})::DECIMAL(30, 10), 2) AS DECIMAL(12, 2))"

    variance_pct = ratio("(x - b - t) * 1000000000000", "(b + t) * 10000000000", 3)
    columns = {name: trim(name) for name in TEXT_WIDTHS if name in FIELDS} | {
        "source_code": f"upper({trim('source_code')})",
        "destination_code": f"upper({trim('destination_code')})",
        "departure_at": _DEPARTURE,
        "arrival_at": _ARRIVAL,
        "duration_hrs": parse_decimal("duration_hrs", "DECIMAL(8, 4)"),
        "stopover_count": STOPOVER_COUNT,
        "base_fare_bdt": to_money("b"),
        "tax_surcharge_bdt": to_money("t"),
        "total_fare_reported_bdt": to_money("x"),
        "total_fare_computed_bdt": "computed",
        "fare_variance_bdt": to_money(f"{to_money('x')} - computed"),
        "has_fare_discrepancy": f"abs(x - b - t) > {tolerance}",
        "fare_variance_pct": f"""try_cast(CASE WHEN b + t > 0 THEN {variance_pct} WHEN x - b - t IS NOT NULL THEN 0 END
                                          AS DECIMAL(7, 3))""",
        "is_peak_season": f"lower({trim('seasonality')}) <> 'regular'",
        "days_before_departure": small_integer("days_before_departure"),
    }
    return f"""
    SELECT {", ".join(f"{columns.get(name, name)} AS {name}" for name in TYPED_SCHEMA)}, abs(x - b - t) AS gap
    FROM (SELECT *, {parse_decimal("base_fare_bdt")} AS b, {parse_decimal("tax_surcharge_bdt")} AS t, {parse_decimal("total_fare_bdt")} AS x,
                 {to_money(f"{to_money('b')} + {to_money('t')}")} AS computed
          FROM {source_table})"""


_STORAGE_PROBLEMS = ", ".join(
    f"""{{'column_name': '{name}', 'problem': CASE WHEN {name} IS NULL THEN 'no_value'
         {f"WHEN length({name}) > {TEXT_WIDTHS[name]} THEN 'too_long'" if name in TEXT_WIDTHS else ""} END}}"""
    for name in TYPED_SCHEMA
)


def validation_ctes(
    raw: str = "raw_fares", tolerance: str = "0.01", lookups: str = LOOKUP_CTES
) -> str:
    """Build the validation CTEs, from ``rejects`` through ``staging`` to the per-batch check summary ``batches``."""
    return f"""{lookups},
rejects AS MATERIALIZED (
    {rule_violations_sql(*ROW_RULES, raw=raw)}
    UNION ALL SELECT batch_id, raw_row_num, reason_code, reason_detail, NULL FROM ({occurrence_numbers_sql(raw)})
              WHERE occurrence > 1),
rejected AS (
    SELECT batch_id, raw_row_num, string_agg(reason_code, ',' ORDER BY reason_code) AS reasons
    FROM rejects GROUP BY ALL),
clean AS (FROM {raw} ANTI JOIN rejects USING (batch_id, raw_row_num)),
staging AS MATERIALIZED ({typed_rows_sql("clean", tolerance)}),
findings AS (
    FROM (SELECT batch_id, raw_row_num, unnest([{_STORAGE_PROBLEMS}], recursive := true) FROM staging)
    WHERE problem IS NOT NULL),
batches AS (
    SELECT batch_id, count(*) AS rows_ingested, count(reasons) AS rows_rejected,
           batch_id NOT IN (SELECT batch_id FROM findings) AS storable,
           batch_id IN (
               SELECT batch_id FROM staging GROUP BY batch_id
               HAVING min(least(base_fare_bdt, tax_surcharge_bdt, days_before_departure, stopover_count)) >= 0
                  AND min(least({FARE}, duration_hrs)) > 0 AND max(stopover_count) <= 2) AS in_range
    FROM {raw} LEFT JOIN rejected USING (batch_id, raw_row_num) GROUP BY batch_id)"""


def _csv_fields(record: str) -> str:
    return f"""[CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(',' || {record}, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""


_MAPPED_FIELDS = ", ".join(
    f"fields[list_position(names, '{name}')] AS {field}"
    for name, field in HEADER_TO_FIELD.items()
)

LANDING_CTES = f"""
headers AS (
    SELECT file_id, CASE WHEN header_line <> '' THEN {_csv_fields("header_line")} ELSE [] END AS names
    FROM extract_files),
given AS (SELECT file_id, unnest(names) AS header_name FROM headers),
header_problems AS (
    SELECT file_id, 'missing' AS problem, header_name
    FROM (SELECT *, unnest({string_list_literal(REQUIRED_HEADERS)}) AS header_name FROM headers)
    WHERE NOT list_contains(names, header_name)
    UNION SELECT file_id, 'unmapped', header_name FROM given
          WHERE NOT list_contains({string_list_literal(HEADER_TO_FIELD)}, header_name)
    UNION SELECT file_id, 'repeated', header_name FROM given GROUP BY ALL HAVING count(*) > 1),
landed AS MATERIALIZED (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS raw_row_num, {_MAPPED_FIELDS}
    FROM (SELECT *, {_csv_fields("line")} AS fields FROM extract_lines WHERE line <> '')
    JOIN headers USING (file_id) ANTI JOIN header_problems USING (file_id)),
one_batch AS MATERIALIZED (
    SELECT 'all' AS batch_id, row_number() OVER (ORDER BY file_id, raw_row_num) AS raw_row_num, file_id, {ALL_FIELDS}
    FROM landed)"""


def fare_mart_sql(fact_table: str) -> str:
    """Build a query that aggregates a fact table into the airline fare mart."""
    return f"""
    SELECT airline, count(*) AS bookings, {mean(FARE)} AS avg_total_fare_bdt,
           min({FARE}) AS min_total_fare_bdt, max({FARE}) AS max_total_fare_bdt,
           {mean("base_fare_bdt")} AS avg_base_fare_bdt, {mean("tax_surcharge_bdt")} AS avg_tax_bdt,
           count(*) FILTER (has_fare_discrepancy) AS discrepancy_row_count
    FROM {fact_table} GROUP BY airline"""


def mart_ctes(fact_table: str) -> str:
    """Build CTEs for the four marts and their ``overview`` from a fact table."""
    aggregates = (f"sum({FARE})", "count(*)")
    regular_aggregates = [
        f"(SELECT {aggregate} FROM {fact_table} WHERE seasonality = 'Regular')"
        for aggregate in aggregates
    ]
    vs_regular_pct = premium(*aggregates, *regular_aggregates)
    return f"""
kpi_fare_by_airline AS ({fare_mart_sql(fact_table)}),
kpi_seasonal_variation AS (
    SELECT seasonality, lower(seasonality) <> 'regular' AS is_peak_season, count(*) AS bookings,
           {mean(FARE)} AS avg_total_fare_bdt, ({vs_regular_pct})::DECIMAL(8, 3) AS vs_regular_pct
    FROM {fact_table} GROUP BY seasonality),
kpi_bookings_by_airline AS (
    SELECT airline, count(*) AS bookings,
           {ratio("100 * count(*)", f"SELECT count(*) FROM {fact_table}", 3)}::DECIMAL(8, 3) AS share_pct,
           count(DISTINCT (source_code, destination_code))::INTEGER AS routes_served,
           sum({FARE})::DECIMAL(18, 2) AS total_fare_bdt
    FROM {fact_table} GROUP BY airline),
kpi_popular_routes AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, source_code, destination_code))::INTEGER AS rank_position,
           source_code, min(source_name) AS source_name, destination_code, min(destination_name) AS destination_name,
           count(*) AS bookings, {mean(FARE)} AS avg_total_fare_bdt,
           count(DISTINCT airline)::INTEGER AS airlines_serving
    FROM {fact_table} GROUP BY source_code, destination_code),
overview AS (
    SELECT 'kpi_bookings_by_airline' AS mart, airline AS member, '' AS destination_code, bookings,
           total_fare_bdt AS amount_bdt
    FROM kpi_bookings_by_airline
    UNION ALL SELECT 'kpi_fare_by_airline', airline, '', bookings, avg_total_fare_bdt FROM kpi_fare_by_airline
    UNION ALL SELECT 'kpi_seasonal_variation', seasonality, '', bookings, avg_total_fare_bdt FROM kpi_seasonal_variation
    UNION ALL SELECT 'kpi_popular_routes', source_code, destination_code, bookings, avg_total_fare_bdt
              FROM kpi_popular_routes)"""


HISTORY_MART_CTES = f"fact AS (SELECT *, {HAS_FARE_DISCREPANCY} AS has_fare_discrepancy FROM fare_history), {mart_ctes('fact')}"

# CTEs for a refresh that loads all deliveries as one batch, using the relaxed reject-rate threshold.
REFRESH_CTES = f"""{LANDING_CTES}, {validation_ctes("one_batch")},
fact AS (FROM staging WHERE (SELECT rows_rejected <= 0.6 * rows_ingested AND storable AND in_range FROM batches)),
{mart_ctes("fact")}"""

LATEST_BATCH_ID = "(SELECT max(batch_id) FROM fare_history)"


def _corrected_amount(amount: str) -> str:
    latest = f"last(c.{amount} ORDER BY corrected_at, correction_id) FILTER (c.{amount} IS NOT NULL)"
    return f"coalesce({latest}, any_value(f.{amount})) AS {amount}"


CORRECTION_CTES = f"""
usable AS (SELECT DISTINCT * FROM fare_corrections WHERE change_type IN ('update', 'delete')),
amended AS (
    SELECT f.batch_id, f.raw_row_num, airline, departure_at,
           {_corrected_amount("base_fare_bdt")}, {_corrected_amount("tax_surcharge_bdt")}, {_corrected_amount(FARE)},
           count(correction_id) AS corrections, count(*) FILTER (change_type = 'delete') > 0 AS is_deleted
    FROM fare_history f LEFT JOIN usable c USING (batch_id, raw_row_num)
    GROUP BY f.batch_id, f.raw_row_num, airline, departure_at),
corrected AS (FROM amended WHERE NOT is_deleted)"""
