"""Backfill a new streaming job from stored data."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from faremart.errors import BadParameter
from faremart.sources.files import Folder, listing_digest
from faremart.sources.warehouse import Warehouse

# Cap the input per micro-batch to limit how much must be reprocessed after a failure.
_BYTES_PER_TRIGGER = 64 * 1024**3


class Backfill:
    """Replays stored data through a streaming job in chunks, restarting the job from its checkpoint for each.

    The ``inbox`` folder and the staged data are stored in the warehouse along with the checkpoint, so an
    interrupted backfill resumes where it stopped and rerunning a completed one adds no rows.
    """

    def __init__(self, warehouse: Warehouse, name: str, num_chunks: int = 2):
        self._spark = warehouse.spark
        self._waves = num_chunks
        self._folder = Folder(
            warehouse.spark, warehouse.root.path(f"_backfills/{name}")
        )
        self._folder.create("inbox")
        self.inbox = self._folder.path("inbox")

    def prepare(self, write_fn: Callable[[str], object], *sources: DataFrame) -> None:
        """Stage the source data with ``write_fn`` unless already staged. Each subfolder is delivered atomically."""
        digest = listing_digest(
            self._spark, *[path for source in sources for path in source.inputFiles()]
        )
        if not self._folder.exists("waiting"):
            temp_dir = uuid.uuid4().hex
            try:
                write_fn(self._folder.path(temp_dir))
                self._folder.write_text(f"{temp_dir}/_source", digest)
                self._folder.rename(temp_dir, "waiting")
            finally:
                self._folder.remove(temp_dir)
        if self._folder.read_text("waiting/_source") != digest:
            raise BadParameter(
                f"{self._folder.location} was filled from other files; use a new warehouse"
            )

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Move each chunk into the inbox in turn and run the query until it terminates."""
        pending = [
            name
            for name in self._folder.names("waiting")
            if not name.startswith(("_", "."))
        ]
        if not pending and not self._folder.names("inbox"):
            # Without an input file no micro-batch would run, and the output tables would never be created.
            self._folder.write_text("inbox/nothing", "")
        for chunk_index in range(self._waves):
            for name in pending[chunk_index :: self._waves]:
                self._folder.rename(f"waiting/{name}", f"inbox/{name}")
            start_query().awaitTermination()


def backfill_table(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 2,
) -> None:
    """Replay a table through a streaming job. Rows are hash-partitioned into chunks, not ordered by event time."""
    spark = df.sparkSession
    backfill = Backfill(warehouse, name, num_chunks)
    chunked_df = df.withColumn("wave", pmod(xxhash64(*df.columns), lit(num_chunks)))
    backfill.prepare(chunked_df.write.partitionBy("wave").parquet, df)
    stream = (
        spark.readStream.schema(df.schema)
        .options(recursiveFileLookup=True, maxBytesPerTrigger=_BYTES_PER_TRIGGER)
        .parquet(backfill.inbox)
    )
    backfill.run(lambda: start_query(stream))
