"""Bucketed storage for raw rows, so any number of rejects can be excluded without shuffling the raw data.

Each ingestion task holds consecutive rows, so it can bucket them by row number block without a shuffle.
A later join on row number only needs to shuffle the other side to match those buckets.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from faremart import schemas
from faremart.session import configured

# Spark's default bucket limit per table. A batch with more splits gets larger buckets.
_MAX_BUCKETS = 100_000


class RowBlocks(NamedTuple):
    """Bucketing spec for one batch: blocks of ``block_rows`` consecutive rows, hashed into ``buckets``."""

    buckets: int
    block_rows: int

    @classmethod
    def fitting(cls, num_rows: int, num_splits: int) -> "RowBlocks":
        """Build a spec with about one bucket and two blocks per input split."""
        return cls(
            min(num_splits, _MAX_BUCKETS), math.ceil((num_rows + 1) / (2 * num_splits))
        )

    def write(self, raw_df: DataFrame, path: str) -> None:
        """Write bucketed raw rows to a new directory, which can also be read as plain Parquet."""
        with _temp_table_name(raw_df.sparkSession) as table_name:
            writer = raw_df.withColumn("row_block", self._block()).write.bucketBy(
                self.buckets, "row_block"
            )
            writer.saveAsTable(table_name, "parquet", path=path)

    @contextmanager
    def read_without(self, path: str, rejects_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows at ``path`` anti-joined with the rejects. The result is only valid inside the context."""
        spark = rejects_df.sparkSession
        table_ddl = (
            f"({schemas.to_ddl(schemas.RAW_SCHEMA)}, row_block bigint) USING parquet"
        )
        join_config = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        with _temp_table_name(spark) as table_name, configured(spark, join_config):
            escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
            bucket_clause = f"CLUSTERED BY (row_block) INTO {self.buckets} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table_name} {table_ddl} {bucket_clause} LOCATION '{escaped_path}'"
            )
            keys_df = rejects_df.select(
                self._block().alias("row_block"), "raw_row_num"
            ).hint("shuffle_hash")
            yield spark.table(table_name).join(
                keys_df, keys_df.columns, "left_anti"
            ).select(*schemas.RAW_SCHEMA)

    def _block(self) -> Column:
        return expr(f"raw_row_num div {self.block_rows}")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only tracks bucketing in its catalog. The table is external, so dropping it keeps the data files.
    """
    table_name = f"faremart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
