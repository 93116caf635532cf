"""Schemas and reader for the input tables, each stored in the data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from faremart import schemas

_HISTORY_EXCLUDED_COLUMNS = {
    "stopover_count",
    "total_fare_computed_bdt",
    "fare_variance_bdt",
    "has_fare_discrepancy",
    "fare_variance_pct",
    "is_peak_season",
}

INPUT_TABLES = {
    "raw_fares": schemas.RAW_SCHEMA,
    "extract_files": {
        "file_id": "bigint",
        "file_path": "string",
        "delivered_at": "timestamp_ntz",
        "header_line": "string",
    },
    "extract_lines": {"file_id": "bigint", "line_no": "bigint", "line": "string"},
    "refresh_runs": {
        "run_id": "string",
        "triggered_at": "timestamp_ntz",
        "source_csv_path": "string",
        "fare_tolerance": "decimal(9,4)",
        "reject_rate_threshold": "decimal(9,4)",
    },
    "ref_airports": dict.fromkeys(schemas.AIRPORTS_SCHEMA, "string"),
    "ref_allowed_values": dict.fromkeys(schemas.ALLOWED_VALUES_SCHEMA, "string"),
    "lookup_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        "field_name": "string",
        "lookup_value": "string",
        "lookup_detail": "string",
    },
    "fare_history": {
        name: data_type
        for name, data_type in schemas.FACT_SCHEMA.items()
        if name not in _HISTORY_EXCLUDED_COLUMNS
    },
    "history_rejects": schemas.REJECTS_SCHEMA,
    "fare_corrections": {
        "correction_id": "bigint",
        "batch_id": "string",
        "raw_row_num": "bigint",
        "corrected_at": "timestamp_ntz",
        "change_type": "string",
        **dict.fromkeys(schemas.AMOUNT_COLUMNS, schemas.MONEY_TYPE),
    },
    "live_columns": {
        "site_name": "string",
        "ordinal_position": "int",
        "column_name": "string",
        "data_type": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
