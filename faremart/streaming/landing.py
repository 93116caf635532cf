"""Ingest fare extracts as they arrive in a watched folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from faremart.operators.rules import completeness_rules
from faremart.plans.landing import to_raw_batches
from faremart.sources.archive import archived_file_id, restore_extracts
from faremart.sources.extracts import Delivery, ExtractIdFn, each_file, read_lines
from faremart.sources.scratch import temporary_folder
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Release, Warehouse
from faremart.streaming.backfill import Backfill
from faremart.streaming.runner import Sinks


def watch_folder(
    sinks: Sinks, folder: str, extract_id_fn: ExtractIdFn = each_file
) -> StreamingQuery:
    """Append each new extract to ``landed`` as a separate batch. Extracts must be delivered atomically.

    Upload each file with a leading dot or underscore in its name so that it is ignored, then rename it.
    ``arrivals`` records every extract's header, and ``refused_files`` records rejection reasons.
    """

    def ingest_batch(release: Release, lines_df: DataFrame) -> None:
        with temporary_folder(lines_df.sparkSession) as temp_dir:
            delivery = Delivery(lines_df, extract_id_fn, temp_dir)
            release.append_all(
                {
                    "landed": to_raw_batches(delivery),
                    "arrivals": delivery.headers,
                    "refused_files": delivery.problems(),
                }
            )

    return sinks.publish(
        read_lines(sinks.warehouse.spark.readStream, folder), "landing", ingest_batch
    )


def stream_land_extracts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay archived extracts through a watched folder and return an ingestion summary for each."""
    warehouse = warehouse or Warehouse.scratch(spark)
    backfill = Backfill(warehouse, "landing")
    archive_dfs = [
        read_table(spark, data_dir, name) for name in ("extract_files", "extract_lines")
    ]
    backfill.prepare(
        lambda folder: restore_extracts(spark, data_dir, folder), *archive_dfs
    )
    backfill.run(
        lambda: watch_folder(Sinks(warehouse), backfill.inbox, archived_file_id)
    )

    [completeness_rule] = completeness_rules()
    stats_df = (
        warehouse.read("landed")
        .groupBy("extract")
        .agg(
            count("*").alias("rows_landed"),
            count_if(completeness_rule.broken).alias("incomplete_rows"),
            count_distinct("airline").alias("airlines"),
        )
    )
    summary_df = (
        warehouse.read("arrivals")
        .select("extract", "accepted")
        .join(stats_df, "extract", "left")
    )
    return summary_df.fillna(0).withColumnRenamed("extract", "file_id")
