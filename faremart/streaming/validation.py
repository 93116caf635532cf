"""Validate streaming raw rows and incrementally update the airline mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from faremart.functions.times import utc_now
from faremart.operators.gates import storage_problems
from faremart.operators.lookups import Lookups
from faremart.operators.marts import fact_to_cells, aggregate_cells, fare_by_airline
from faremart.operators.quarantine import with_reject_reasons
from faremart.operators.rules import row_rules
from faremart.operators.staging import to_typed_rows
from faremart.schemas import AMOUNT_COLUMNS, RAW_SCHEMA, ROW_KEY
from faremart.session import cached
from faremart.settings import DEFAULT_SETTINGS, Settings
from faremart.sources.lookups import read_raw_with_lookups
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Release, Warehouse
from faremart.streaming.backfill import backfill_table
from faremart.streaming.duplicates import (
    deduplicate_by_key,
    deduplicate_within_batches,
    with_content_hash,
)
from faremart.streaming.runner import Sinks, use_rocksdb_state_store

_DESTINATIONS = {"clean": "clean", "rejects": "rejected_rows"}


def route_rows(
    sinks: Sinks,
    raw: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Append each row, with its raw values and reject reasons, to ``clean`` or ``rejected_rows``. Stateless."""

    def route_batch(release: Release, batch_df: DataFrame) -> None:
        release.append_routed(
            _DESTINATIONS.values(),
            batch_df,
            expr("if(reasons = '', 'clean', 'rejected_rows')"),
        )

    return sinks.publish(
        with_reject_reasons(raw, lookups, row_rules(settings)),
        "quarantine",
        route_batch,
    )


def write_distinct_rows(sinks: Sinks, raw: DataFrame) -> StreamingQuery:
    """Deduplicate rows within each ``batch_id`` and append them to ``distinct_rows``."""
    distinct_df = deduplicate_by_key(with_content_hash(raw), "content").drop("content")
    with use_rocksdb_state_store(raw.sparkSession):
        return sinks.publish(
            distinct_df,
            "distinct_rows",
            lambda release, df: release.append("distinct_rows", df),
        )


def mart_inputs(
    raw: DataFrame, lookups: Lookups, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the ``content`` hash and airline mart columns, plus ``reasons`` and ``raw`` text for invalid rows.

    This runs before the deduplication shuffle, so raw text is shuffled only for invalid rows.
    """
    # Duplicates have the same reasons. Adding them to the key keeps rules and casts in separate codegen methods.
    flagged_df = deduplicate_within_batches(
        with_reject_reasons(with_content_hash(raw), lookups, row_rules(settings)),
        "content",
        "reasons",
    )
    typed_df = to_typed_rows(
        flagged_df,
        lookups,
        settings,
        col("content"),
        col("reasons"),
        struct(*RAW_SCHEMA).alias("raw"),
    )
    return typed_df.withColumn("problems", storage_problems()).selectExpr(
        "content",
        "if(reasons = '', problems, reasons) AS reasons",
        "if(reasons = '' AND problems = '', NULL, raw) AS raw",
        "airline",
        *AMOUNT_COLUMNS,
        "has_fare_discrepancy",
    )


def maintain_airline_mart(
    sinks: Sinks,
    raw: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Publish ``kpi_fare_by_airline`` after every micro-batch, and append unusable rows to ``set_aside``.

    Copies count once in both.
    """
    is_valid = col("reasons") == ""

    def merge_batch(release: Release, batch_df: DataFrame) -> None:
        with cached(batch_df) as cached_df:
            cells_df = aggregate_cells(
                fact_to_cells(cached_df.filter(is_valid)), ["airline"]
            )
            if "airline_cells" in release.tables:
                cells_df = aggregate_cells(
                    cells_df.unionByName(release.read("airline_cells")), ["airline"]
                )
            release.replace("airline_cells", cells_df)
            release.append(
                "set_aside", cached_df.filter(~is_valid).select("raw.*", "reasons")
            )
        mart_df = fare_by_airline(release.read("airline_cells"))
        release.replace(
            "kpi_fare_by_airline", mart_df.withColumn("built_at", utc_now())
        )

    distinct_df = (
        mart_inputs(raw, lookups, settings).dropDuplicates(["content"]).drop("content")
    )
    with use_rocksdb_state_store(raw.sparkSession):
        return sinks.publish(distinct_df, "airline_mart", merge_batch)


def stream_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream ``raw_fares`` through the validation rules and return each row's sink and reject reasons."""
    sinks = Sinks(warehouse or Warehouse.scratch(spark))
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    backfill_table(
        sinks.warehouse,
        "quarantine",
        raw,
        lambda stream: route_rows(sinks, stream, lookups),
    )
    clean_df, rejected_df = (
        sinks.warehouse.read(name).select(*ROW_KEY, lit(sink).alias("sink"), "reasons")
        for sink, name in _DESTINATIONS.items()
    )
    return clean_df.union(rejected_df)


def stream_deduplicate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream and deduplicate ``raw_fares``, then count the remaining rows per batch and airline."""
    sinks = Sinks(warehouse or Warehouse.scratch(spark))
    raw = read_table(spark, data_dir, "raw_fares")
    backfill_table(
        sinks.warehouse,
        "distinct_rows",
        raw,
        lambda stream: write_distinct_rows(sinks, stream),
    )
    distinct_df = sinks.warehouse.read("distinct_rows").fillna({"airline": ""})
    return distinct_df.groupBy("batch_id", "airline").agg(count("*").alias("rows_kept"))


def stream_airline_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream ``raw_fares`` into the airline fare mart and return its latest published version."""
    sinks = Sinks(warehouse or Warehouse.scratch(spark))
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    backfill_table(
        sinks.warehouse,
        "airline_mart",
        raw,
        lambda stream: maintain_airline_mart(sinks, stream, lookups),
    )
    return sinks.warehouse.read("kpi_fare_by_airline").drop(
        "avg_base_fare_bdt", "avg_tax_bdt", "built_at"
    )
