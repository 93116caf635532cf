"""Restore deliveries archived in the ``extract_files`` and ``extract_lines`` tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from faremart.operators.joins import broadcast_if_small
from faremart.sources.extracts import Delivery
from faremart.sources.scratch import temporary_folder
from faremart.sources.tables import read_table

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def restore_extracts(
    spark: SparkSession, data_dir: str, output_dir: str, only: DataFrame | None = None
) -> None:
    """Restore archived deliveries as CSV in a new directory, optionally filtered to the file IDs in ``only``.

    Each delivery becomes a subdirectory of part files that concatenate to the original, so even a very large
    delivery is written in parallel. Read them back with ``archived_file_id`` as the extract ID function.
    """
    files_df = read_table(spark, data_dir, "extract_files")
    if only is not None:
        files_df = files_df.join(only, "file_id", "left_semi")
    # Readers strip one leading BOM as the encoding signature, so double any BOM that is part of the data.
    header = regexp_replace(
        coalesce("header_line", lit("")), rf"\A{_BYTE_ORDER_MARK}", "$0$0"
    )
    headers_df = files_df.select(
        "file_id", lit(None).cast("long").alias("line_no"), header.alias("line")
    )
    # Any record may start a part file. Preserve its leading BOM by prepending an empty line, which readers skip.
    line = col("line")
    bom_safe_line = when(
        line.startswith(_BYTE_ORDER_MARK), concat(lit("\n"), line)
    ).otherwise(line)
    lines_df = read_table(spark, data_dir, "extract_lines").withColumn(
        "line", bom_safe_line
    )
    records_df = lines_df.join(
        broadcast_if_small(files_df.select("file_id")), "file_id", "left_semi"
    )
    (
        headers_df.unionByName(records_df)
        .repartitionByRange("file_id", "line_no")
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", "line")
        .write.partitionBy("file_id")
        .text(output_dir)
    )


def archived_file_id(path: Column) -> Column:
    """Extract the delivery's ``file_id`` from the path of a restored part file."""
    return regexp_extract(path, r"/file_id=(-?[0-9]+)/[^/]+\z", 1).cast("long")


@contextmanager
def restored_extracts(
    spark: SparkSession, data_dir: str, only: DataFrame | None = None
) -> Iterator[str]:
    """Restore archived deliveries as CSV in a temporary directory and yield its path."""
    with temporary_folder(spark) as scratch_dir:
        restore_extracts(spark, data_dir, f"{scratch_dir}/extracts", only)
        yield f"{scratch_dir}/extracts"


def read_archived_delivery(
    spark: SparkSession,
    data_dir: str,
    scratch_dir: str | None = None,
    only: DataFrame | None = None,
) -> Delivery:
    """Restore archived deliveries and read them as CSV, using ``file_id`` as the extract ID."""
    with restored_extracts(spark, data_dir, only) as extracts_dir:
        return Delivery.read(spark, extracts_dir, archived_file_id, scratch_dir)
