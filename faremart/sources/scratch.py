"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts the lineage, and tells the optimizer its true size.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from faremart.errors import BadParameter
from faremart.sources.files import Folder

# Fallback scratch directory for local mode, deleted when the application exits.
_LOCAL_ROOT = f"faremart-{uuid.uuid4().hex}"


def _shared_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise BadParameter(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = Folder(spark, Path(tempfile.gettempdir()).as_uri())
    temp_dir.create(_LOCAL_ROOT)
    temp_dir.remove_on_exit(_LOCAL_ROOT)
    return Folder(spark, temp_dir.path(_LOCAL_ROOT))


def _generate_unique_name() -> str:
    return f"faremart-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    root = _shared_root(spark)
    name = _generate_unique_name()
    root.create(name)
    root.remove_on_exit(name)
    return root.path(name)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an empty shared directory and delete it afterwards, so long-running jobs do not accumulate files."""
    root = _shared_root(spark)
    name = _generate_unique_name()
    root.create(name)
    try:
        yield root.path(name)
    finally:
        root.remove(name)


def materialize(
    rows: DataFrame, within: str | None = None, divided_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    ``within`` is the scratch directory (a new one by default), and ``divided_by`` lists the partition columns.
    """
    path = f"{within or create_scratch_folder(rows.sparkSession)}/{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=list(divided_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationStore:
    """Checkpoint store for loops where each iteration reads only the previous result. Keeps only the latest."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, create_scratch_folder(spark))
        self._count = 0

    def store(self, rows: DataFrame, /, **measures: Column) -> tuple[DataFrame, dict]:
        """Checkpoint with ``materialize_measured``. The previous checkpoint is deleted and can no longer be read."""
        result = materialize_measured(
            rows, self._folder.path(str(self._count + 1)), **measures
        )
        self._folder.remove(str(self._count))
        self._count += 1
        return result


def materialize_measured(
    rows: DataFrame, within: str | None = None, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in measures.items()]
    )
    return materialize(observed_df, within), observation.get
