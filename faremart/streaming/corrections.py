"""Apply a stream of corrections to stored fares, handling duplicates and out-of-order delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, when
from pyspark.sql.streaming import StreamingQuery

from faremart.operators import corrections
from faremart.operators.joins import broadcast_if_small, estimate_size_bytes
from faremart.schemas import AMOUNT_COLUMNS, ROW_KEY
from faremart.session import run_concurrently
from faremart.sources.scratch import materialize, materialize_measured, temporary_folder
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Release, Warehouse
from faremart.streaming.backfill import backfill_table
from faremart.streaming.duplicates import deduplicate_by_key
from faremart.streaming.runner import Sinks, use_rocksdb_state_store

# Each output partition holds the corrected rows from a range of this many consecutive rows in a batch.
_ROWS_PER_PARTITION = 2**27


def _partition_key() -> Column:
    """Build a partition key from the batch ID and row range. The ID is hashed to make it path-safe."""
    return expr(
        f"concat(sha2(batch_id, 224), '-', raw_row_num div {_ROWS_PER_PARTITION})"
    )


def apply_corrections(
    sinks: Sinks, corrections_df: DataFrame, fares_df: DataFrame
) -> StreamingQuery:
    """Upsert corrected rows into ``corrected_fares`` and quarantine invalid corrections in ``corrections_set_aside``.

    Each row stores the timestamp and ID of its latest amount update, so late corrections are ordered correctly.
    A micro-batch looks up only fares with no prior correction and rewrites only the affected partitions.
    """
    spark = fares_df.sparkSession

    def upsert_batch(release: Release, batch_df: DataFrame) -> None:
        with temporary_folder(spark) as temp_dir:
            _upsert(
                release,
                materialize(batch_df, temp_dir),
                fares_df.select(*ROW_KEY, *AMOUNT_COLUMNS),
                temp_dir,
            )

    with use_rocksdb_state_store(spark):
        return sinks.publish(
            deduplicate_by_key(corrections_df, "correction_id"),
            "fare_corrections",
            upsert_batch,
        )


def _upsert(
    release: Release, batch_df: DataFrame, fares_df: DataFrame, temp_dir: str
) -> None:
    existing_df = None
    existing_fares_df = fares_df.limit(0)
    if "corrected_fares" in release.tables:
        overlapping_df = batch_df.filter(
            _partition_key().isin(list(release.tables["corrected_fares"].parts))
        )
        existing_df = release.read(
            "corrected_fares",
            overlapping_df.agg(collect_set(_partition_key())).first()[0],
        )
        existing_fares_df = existing_df.select(fares_df.columns)
    new_keys_df = batch_df.select(*ROW_KEY).subtract(existing_fares_df.select(*ROW_KEY))
    target_df = existing_fares_df.union(_lookup_fares(fares_df, new_keys_df, temp_dir))
    target_df, metrics = materialize_measured(
        target_df, temp_dir, parts=collect_set(_partition_key())
    )
    merged_df = corrections.apply_net_changes(
        target_df, corrections.compute_net_changes(batch_df, existing_df), "inner"
    )
    run_concurrently(
        target_df.sparkSession,
        lambda: release.replace_parts(
            "corrected_fares", merged_df, _partition_key(), metrics["parts"]
        ),
        lambda: release.append(
            "corrections_set_aside", corrections.set_aside(target_df, batch_df)
        ),
    )


def _lookup_fares(fares_df: DataFrame, keys_df: DataFrame, temp_dir: str) -> DataFrame:
    """Return fares matching the keys. Key ranges are pushed down to the scan, which is skipped if there are none."""
    key_ranges = {name: array(F.min(name), F.max(name)) for name in ROW_KEY}
    keys_df, metrics = materialize_measured(
        keys_df, temp_dir, size=estimate_size_bytes(keys_df), **key_ranges
    )
    for name in ROW_KEY:
        fares_df = fares_df.filter(col(name).between(*metrics[name]))
    return fares_df.join(
        broadcast_if_small(keys_df, metrics["size"]), list(ROW_KEY), "left_semi"
    )


def stream_fare_corrections(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream ``fare_corrections`` against ``fare_history`` and return the updated or deleted rows."""
    sinks = Sinks(warehouse or Warehouse.scratch(spark))
    history_df = read_table(spark, data_dir, "fare_history")
    corrections_df = read_table(spark, data_dir, "fare_corrections")
    backfill_table(
        sinks.warehouse,
        "fare_corrections",
        corrections_df,
        lambda stream: apply_corrections(sinks, stream, history_df),
    )
    is_deleted = col("deletes") > 0
    return sinks.warehouse.read("corrected_fares").select(
        *ROW_KEY,
        (col("updates") + col("deletes")).alias("corrections"),
        is_deleted.alias("is_deleted"),
        *[when(~is_deleted, col(amount)).alias(amount) for amount in AMOUNT_COLUMNS],
    )
