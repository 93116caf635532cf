"""Deduplicate a stream, regardless of how far apart the duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

from faremart.functions.digests import content_digest
from faremart.schemas import FIELDS


def deduplicate_within_batches(df: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate on ``key_cols`` map-side, within each Arrow batch. Only the key columns leave the JVM.

    Streaming deduplication has no pre-shuffle step, so all duplicates of a row would otherwise go to one task.
    """
    is_first_in_batch = pandas_udf(
        lambda keys: ~keys.duplicated(), "boolean"
    ).asNondeterministic()
    return (
        df.withColumn("_is_first", is_first_in_batch(struct(*key_cols)))
        .where("_is_first")
        .drop("_is_first")
    )


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per ``key_col`` value. There is no watermark, so late rows are not discarded."""
    return deduplicate_within_batches(df, key_col).dropDuplicates([key_col])


def with_content_hash(raw: DataFrame) -> DataFrame:
    """Add ``content``, a hash of the row's batch ID and fields used as its key in the state store."""
    return raw.withColumn("content", content_digest(["batch_id", *FIELDS]))
