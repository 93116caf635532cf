"""Corpus table readers and preprocessing helpers shared by the LLM operators."""

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, octet_length, struct, to_json

from faremart.llm.arrays import MAX_BATCH_BYTES
from faremart.operators.joins import materialize_join_side

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Spark's default batch sizes assume short rows. A batch of documents takes tens of MB in both the JVM and Python.
SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# Target amount of text per task in grouped operations, comparable to a file scan task.
TASK_BYTES = 128 * 1024 * 1024


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``CORPUS_TABLES``, including any extra columns.

    As a side effect, applies ``SMALL_BATCHES`` to the session without overriding explicitly configured values.
    """
    for setting, value in SMALL_BATCHES.items():
        spark.conf.set(setting, spark.conf.get(setting, value))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns``, drop null keys, and keep the row with the greatest first column for each key."""
    return deduplicate_full_rows(
        rows.select(col(key).cast("bigint"), *columns), key, columns[0]
    )


def deduplicate_full_rows(
    rows: DataFrame, key: str = "doc_id", by: str = "text"
) -> DataFrame:
    """Drop null keys and keep the row with the greatest ``by`` value for each key, breaking ties on the row's JSON.

    Only the key column and the rows with duplicate keys are shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    duplicate_keys = (
        rows.select(key).groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return rows
    duplicate_keys = materialize_join_side(duplicate_keys)
    max_row = max_by(struct("*"), struct(by, to_json(struct("*")))).alias("row")
    deduplicated = rows.join(duplicate_keys, key, "left_semi").groupBy(key).agg(max_row)
    return deduplicated.select("row.*").unionByName(
        rows.join(duplicate_keys, key, "left_anti")
    )


def estimate_num_partitions(rows: DataFrame, column: str, part_bytes: int) -> int:
    """Return the number of partitions needed for each to hold about ``part_bytes`` of ``column``."""
    total_bytes = rows.agg(F.sum(octet_length(column))).first()[0]
    return math.ceil((total_bytes or 1) / part_bytes)


def group_by_sized(rows: DataFrame, corpus_bytes: int, *keys: str) -> GroupedData:
    """Group by ``keys``, repartitioning first if ``corpus_bytes`` needs more than the configured shuffle partitions.

    Adaptive query execution coalesces small partitions, but does not split those too large to sort in memory.
    """
    num_partitions = math.ceil(corpus_bytes / TASK_BYTES)
    if num_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(num_partitions, *keys)
    return rows.groupBy(*keys)
