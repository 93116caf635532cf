"""Declared schemas for every layer. The library never relies on schema inference."""

from collections.abc import Mapping, Sequence

from faremart.errors import SchemaDriftError

# Maps each CSV header in the fare feed to its raw column name.
HEADER_TO_FIELD = {
    "Airline": "airline",
    "Source": "source_code",
    "Source Name": "source_name",
    "Destination": "destination_code",
    "Destination Name": "destination_name",
    "Departure Date & Time": "departure_datetime",
    "Arrival Date & Time": "arrival_datetime",
    "Duration (hrs)": "duration_hrs",
    "Stopovers": "stopovers",
    "Aircraft Type": "aircraft_type",
    "Class": "travel_class",
    "Booking Source": "booking_source",
    "Base Fare (BDT)": "base_fare_bdt",
    "Tax & Surcharge (BDT)": "tax_surcharge_bdt",
    "Total Fare (BDT)": "total_fare_bdt",
    "Seasonality": "seasonality",
    "Days Before Departure": "days_before_departure",
}

# A file is rejected if any of these headers is missing.
REQUIRED_HEADERS = (
    "Airline",
    "Source",
    "Destination",
    "Base Fare (BDT)",
    "Tax & Surcharge (BDT)",
    "Total Fare (BDT)",
)

FIELDS = tuple(HEADER_TO_FIELD.values())
ROW_KEY = ("batch_id", "raw_row_num")
ROUTE_KEY = ("source_code", "destination_code")
OFFER_KEY = ("airline", *ROUTE_KEY, "departure_at", "travel_class")
CATEGORY_FIELDS = ("travel_class", "stopovers", "seasonality")
RAW_AMOUNT_COLUMNS = ("base_fare_bdt", "tax_surcharge_bdt", "total_fare_bdt")
AMOUNT_COLUMNS = ("base_fare_bdt", "tax_surcharge_bdt", "total_fare_reported_bdt")
FARE_COLUMN = "total_fare_reported_bdt"

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(18,2)"

AIRPORTS_SCHEMA = {
    "airport_code": "string",
    "airport_name": "string",
    "is_origin": "boolean",
    "is_destination": "boolean",
}

ALLOWED_VALUES_SCHEMA = {
    "field_name": "string",
    "allowed_value": "string",
    "numeric_equivalent": "smallint",
}

RAW_SCHEMA = {
    "batch_id": "string",
    "raw_row_num": "bigint",
    "ingested_at": "timestamp_ntz",
    **dict.fromkeys(FIELDS, "string"),
}

REJECTS_SCHEMA = {
    "batch_id": "string",
    "raw_row_num": "bigint",
    "reason_code": "string",
    "reason_detail": "string",
    "payload": "string",
    "rejected_at": "timestamp_ntz",
}

TYPED_SCHEMA = {
    "batch_id": "string",
    "raw_row_num": "bigint",
    "airline": "string",
    "source_code": "string",
    "source_name": "string",
    "destination_code": "string",
    "destination_name": "string",
    "departure_at": "timestamp_ntz",
    "arrival_at": "timestamp_ntz",
    "duration_hrs": "decimal(8,4)",
    "stopovers": "string",
    "stopover_count": "smallint",
    "aircraft_type": "string",
    "travel_class": "string",
    "booking_source": "string",
    "base_fare_bdt": MONEY_TYPE,
    "tax_surcharge_bdt": MONEY_TYPE,
    "total_fare_reported_bdt": MONEY_TYPE,
    "total_fare_computed_bdt": MONEY_TYPE,
    "fare_variance_bdt": MONEY_TYPE,
    "has_fare_discrepancy": "boolean",
    "fare_variance_pct": "decimal(7,3)",
    "seasonality": "string",
    "is_peak_season": "boolean",
    "days_before_departure": "smallint",
}

# The staging and fact tables share this schema.
FACT_SCHEMA = {**TYPED_SCHEMA, "loaded_at": "timestamp_ntz"}

# Primary keys of the tables served from a database, where the key columns must be non-null.
TABLE_KEYS = {
    "fact": ROW_KEY,
    "kpi_fare_by_airline": ("airline",),
    "kpi_seasonal_variation": ("seasonality",),
    "kpi_bookings_by_airline": ("airline",),
    "kpi_popular_routes": ROUTE_KEY,
}

# Maximum length of each typed string column, in code points.
TEXT_WIDTHS = {
    "batch_id": 64,
    "airline": 128,
    "source_code": 8,
    "source_name": 255,
    "destination_code": 8,
    "destination_name": 255,
    "stopovers": 32,
    "aircraft_type": 64,
    "travel_class": 32,
    "booking_source": 64,
    "seasonality": 32,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def describe_schema_drift(
    table: str, actual: Sequence[str], expected: Sequence[str], hint: str | None = None
) -> str:
    """Describe a table's schema drift and how to fix it. The default hint applies to warehouse tables."""
    missing = [name for name in expected if name not in actual]
    extra = [name for name in actual if name not in expected]
    order_message = (
        f"its columns are in another order, {list(actual)} and not {list(expected)}"
    )
    if hint is None:
        migrate_hint = (
            "`faremart migrate` to keep its rows, or " if table == "fact" else ""
        )
        hint = f"Run {migrate_hint}`faremart retire {table}` to have the next run create it anew"
    return f"{table} has drifted: {f'missing {missing}, extra {extra}' if missing or extra else order_message}. {hint}"


def require_columns(
    table: str, actual: Sequence[str], expected: Sequence[str], hint: str | None = None
) -> None:
    """Raise ``SchemaDriftError`` if a target table's column names or order differ from its declared schema."""
    if list(actual) != list(expected):
        raise SchemaDriftError(describe_schema_drift(table, actual, expected, hint))
