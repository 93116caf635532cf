"""Run streaming queries that publish to a warehouse."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faremart.session import configured
from faremart.sources.warehouse import Release, Warehouse

# Use RocksDB with changelog checkpointing so each micro-batch uploads only its state changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sinks:
    """Writes streams to a warehouse. Checkpoints are keyed by job name, so a restarted job resumes.

    Without a trigger ``interval``, such as "1 minute", a query processes the available data and then stops.
    """

    warehouse: Warehouse
    interval: str | None = None

    def publish(
        self,
        df: DataFrame,
        name: str,
        write_fn: Callable[[Release, DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Write each micro-batch with ``write_fn`` and commit it as one warehouse release, exactly once.

        Spark replays the last micro-batch if the query stopped before checkpointing its completion. The release
        stores the micro-batch ID with each written table, so replays can be detected and skipped.
        """

        def publish_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
            origin = {"stream": name, "micro_batch": micro_batch_id}
            if any(
                table.origin == origin for table in self.warehouse.tables().values()
            ):
                # Stateful operators commit their state only if their output is fully consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with self.warehouse.release(**origin) as release:
                write_fn(release, batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(publish_batch)
            .option(
                "checkpointLocation", self.warehouse.root.path(f"_checkpoints/{name}")
            )
            .trigger(**trigger)
            .start()
        )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use off-heap RocksDB state for queries started in this block, unless the session is configured otherwise."""
    return configured(spark, _ROCKSDB_STATE_CONFIG)
