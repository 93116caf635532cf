"""Monitor batches during ingestion. There is no watermark because late rows must not be dropped.

State still stays small: one row per batch and non-empty hourly or half-hourly window.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, window
from pyspark.sql.streaming import StreamingQuery

from faremart.operators.lookups import Lookups
from faremart.operators.quarantine import with_reject_reasons
from faremart.operators.rules import row_rules
from faremart.settings import DEFAULT_SETTINGS, Settings
from faremart.sources.lookups import read_raw_with_lookups
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Release, Warehouse
from faremart.streaming.backfill import backfill_table
from faremart.streaming.runner import Sinks

_BURST_AGGREGATIONS = {
    "first_ingested_at": F.min,
    "last_ingested_at": F.max,
    "rows_ingested": F.sum,
    "first_row_num": F.min,
    "last_row_num": F.max,
}


def monitor_reject_rate(
    sinks: Sinks,
    raw: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Maintain ``hourly_reject_rates``, flagging each hour whose reject rate exceeds the threshold."""
    rows_ingested = col("rows_ingested")
    rows_rejected = col("rows_rejected")
    hourly_rates_df = (
        with_reject_reasons(raw, lookups, row_rules(settings))
        .groupBy("batch_id", window("ingested_at", "1 hour"))
        .agg(
            count("*").alias("rows_ingested"),
            count_if(col("reasons") != "").alias("rows_rejected"),
        )
        .select(
            "batch_id",
            col("window.start").alias("window_start"),
            rows_ingested,
            rows_rejected,
            (rows_rejected / rows_ingested).alias("reject_rate"),
            (rows_rejected > rows_ingested * lit(settings.reject_rate_threshold)).alias(
                "alert"
            ),
        )
    )

    def replace_rates(release: Release, rates_df: DataFrame) -> None:
        release.replace("hourly_reject_rates", rates_df)

    return sinks.publish(hourly_rates_df, "reject_rate", replace_rates, "complete")


def track_bursts(
    sinks: Sinks, raw: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> StreamingQuery:
    """Maintain ``load_bursts`` by sessionizing each batch's rows, splitting on gaps longer than ``max_gap``.

    A session window would shuffle all rows of a batch to one task. Tumbling windows of length ``max_gap`` are
    aggregated before the shuffle and cannot contain a longer gap, so only the windows need to be merged.
    """
    windowed_df = raw.groupBy(
        "batch_id", window("ingested_at", f"{max_gap.total_seconds()} seconds")
    ).agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        count("*").alias("rows_ingested"),
        F.min("raw_row_num").alias("first_row_num"),
        F.max("raw_row_num").alias("last_row_num"),
    )

    def replace_bursts(release: Release, df: DataFrame) -> None:
        window_spec = Window.partitionBy("batch_id").orderBy("first_ingested_at")
        gap = col("first_ingested_at") - lag("last_ingested_at").over(window_spec)
        sessions_df = df.withColumn("gap", gap).withColumn(
            "burst", count_if(col("gap") > max_gap).over(window_spec)
        )
        agg_exprs = [
            agg_fn(name).alias(name) for name, agg_fn in _BURST_AGGREGATIONS.items()
        ]
        release.replace(
            "load_bursts",
            sessions_df.groupBy("batch_id", "burst").agg(*agg_exprs).drop("burst"),
        )

    return sinks.publish(windowed_df, "load_bursts", replace_bursts, "complete")


def stream_reject_rate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream ``raw_fares`` and return each batch's hourly reject rate."""
    sinks = Sinks(warehouse or Warehouse.scratch(spark))
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    backfill_table(
        sinks.warehouse,
        "reject_rate",
        raw,
        lambda stream: monitor_reject_rate(sinks, stream, lookups),
    )
    return sinks.warehouse.read("hourly_reject_rates")


def stream_load_bursts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream ``raw_fares`` and return each batch's load bursts, which reveal stalled loads and late rows."""
    sinks = Sinks(warehouse or Warehouse.scratch(spark))
    arrivals_df = read_table(spark, data_dir, "raw_fares").select(
        "batch_id", "raw_row_num", "ingested_at"
    )
    backfill_table(
        sinks.warehouse,
        "load_bursts",
        arrivals_df,
        lambda stream: track_bursts(sinks, stream),
    )
    return sinks.warehouse.read("load_bursts")
