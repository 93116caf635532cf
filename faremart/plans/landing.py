"""Ingestion jobs: land delivered CSV files as strings and seed the airport and allowed values lookups."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, left, lit, sha2

from faremart import schemas
from faremart.functions.times import utc_now
from faremart.operators.headers import header_problems
from faremart.operators.lookups import Lookups, validate_entries
from faremart.session import run_concurrently
from faremart.sources.archive import read_archived_delivery
from faremart.sources.exports import LOSSLESS_CSV_OPTIONS
from faremart.sources.extracts import Delivery
from faremart.sources.lookups import read_lookup_csv
from faremart.sources.scratch import (
    materialize_measured,
    create_scratch_folder,
    temporary_folder,
)
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def to_raw_rows(records: DataFrame, batch_id: Column, *extra: Column) -> DataFrame:
    """Add the batch ID and ingestion timestamp to numbered records and project them to the raw schema."""
    records_with_metadata = records.withColumns(
        {"batch_id": batch_id, "ingested_at": utc_now()}
    )
    return records_with_metadata.select(*schemas.RAW_SCHEMA, *extra)


def to_raw_batches(delivery: Delivery) -> DataFrame:
    """Convert a delivery's records to raw rows, with one batch per ``extract``.

    Batch IDs sort by ingestion time and fit the column width regardless of file path length.
    """
    extract_hash = left(sha2(col("extract").cast("string"), 256), lit(16))
    batch_id = concat_ws(
        "_", lit(f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"), extract_hash
    )
    return to_raw_rows(delivery.records(), batch_id, col("extract"))


def log_refused_extracts(delivery: Delivery) -> list[str]:
    """Log every reason an extract was rejected and return the messages."""
    messages = []
    for extract, problem, header_name in (
        delivery.problems().collect() if delivery.any_refused else ()
    ):
        messages.append(
            f"extract {extract}: {problem}"
            + ("" if header_name is None else f" header {header_name!r}")
        )
        log.warning("refused %s", messages[-1])
    return messages


def land_delivery(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Overwrite ``landed_extracts`` with a delivery's records and ``refused_files`` with its validation errors."""
    log_refused_extracts(delivery)
    with warehouse.release() as release:
        release.replace_all(
            {
                "landed_extracts": to_raw_batches(delivery),
                "refused_files": delivery.problems(),
            }
        )
    return release.read("landed_extracts")


def seed(
    warehouse: Warehouse, airports_csv: str, allowed_values_csv: str
) -> tuple[DataFrame, bool]:
    """Publish both lookups from CSV, or neither if one is empty or has an invalid entry.

    Returns the entries with their validation results, and whether they were published.
    """
    airports = read_lookup_csv(warehouse.spark, airports_csv, schemas.AIRPORTS_SCHEMA)
    allowed_values = read_lookup_csv(
        warehouse.spark, allowed_values_csv, schemas.ALLOWED_VALUES_SCHEMA
    )
    entries, counts = materialize_measured(
        validate_entries(airports, allowed_values),
        invalid=count_if(~col("is_valid")),
        airports=count_if(col("lookup") == "airports"),
        allowed_values=count_if(col("lookup") == "allowed_values"),
    )
    if counts["invalid"] or not counts["airports"] or not counts["allowed_values"]:
        log.error("lookups not published; entries found: %s", counts)
        return entries, False
    with warehouse.release() as release:
        release.replace_all(Lookups.from_text(airports, allowed_values).as_tables())
    return entries, True


def land_extracts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the archived deliveries from CSV and read their records back from the warehouse."""
    with temporary_folder(spark) as scratch_dir:
        raw = land_delivery(
            warehouse or Warehouse.scratch(spark),
            read_archived_delivery(spark, data_dir, scratch_dir),
        )
    return raw.select(col("extract").alias("file_id"), "raw_row_num", *schemas.FIELDS)


def header_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unmapped and duplicate column names in each delivered file's header."""
    return header_problems(read_table(spark, data_dir, "extract_files"), "file_id")


def seed_lookups(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Seed a warehouse from CSV exports of the lookups in ``data_dir`` and return each entry's validation result."""
    scratch_dir = create_scratch_folder(spark)

    def export_csv(table: str) -> str:
        read_table(spark, data_dir, table).write.options(**LOSSLESS_CSV_OPTIONS).csv(
            f"{scratch_dir}/{table}"
        )
        return f"{scratch_dir}/{table}"

    paths = run_concurrently(
        spark,
        lambda: export_csv("ref_airports"),
        lambda: export_csv("ref_allowed_values"),
    )
    entries, published = seed(warehouse or Warehouse.scratch(spark), *paths)
    columns = [name for name in entries.columns if name != "is_valid"]
    return entries.select(*columns, "is_valid", lit(published).alias("published"))
