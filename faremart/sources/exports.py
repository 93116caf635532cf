"""File exports for users and systems outside the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, url_decode, url_encode

from faremart.operators.joins import join_summary
from faremart.schemas import HEADER_TO_FIELD, to_ddl

# These options round-trip strings exactly, including padding, quotes, backslashes and line breaks.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Columns of the reject files sent to the data owner: the source columns, row number and rejection reasons.
_REJECT_EXPORT_COLUMNS = {
    **HEADER_TO_FIELD,
    "Row Number": "raw_row_num",
    "Reasons": "reasons",
}

# Cap the rows per file so each file fits in a spreadsheet and is cheap for a single task to process.
_REJECTED_ROWS_PER_FILE = 50_000

# Spark zero-pads part numbers to five digits, so file names only sort in partition order up to this limit.
_MAX_ORDERED_FILES = 100_000


def write_ordered(df: DataFrame, sort_columns: Sequence[str], output_dir: str) -> None:
    """Write Parquet files that are globally sorted by ``sort_columns`` when read in file name order."""
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ORDERED_FILES
    ):
        partitioned_df = df.repartitionByRange(_MAX_ORDERED_FILES, *sort_columns)
    else:
        partitioned_df = df.repartitionByRange(*sort_columns)
    partitioned_df.sortWithinPartitions(*sort_columns).write.option(
        "maxRecordsPerFile", 0
    ).parquet(output_dir)


def read_ordered(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an ordered export, deriving each row's ``export_position`` from its file name and row index."""
    df = spark.read.parquet(export_dir).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    row_offset = F.sum("count").over(Window.orderBy("file_name")) - col("count")
    offsets_df = (
        df.groupBy("file_name")
        .count()
        .select("file_name", row_offset.alias("rows_before"))
    )
    return (
        join_summary(df, offsets_df, ["file_name"])
        .withColumn("export_position", col("rows_before") + col("row_index") + 1)
        .drop("file_name", "row_index", "rows_before")
    )


def write_rejected_rows(rejected_df: DataFrame, output_dir: str) -> None:
    """Write raw rows and their rejection ``reasons`` as CSV with the source headers, partitioned by batch."""
    columns = [
        col(name).alias(header) for header, name in _REJECT_EXPORT_COLUMNS.items()
    ]
    # URL-encode the partition value because some file systems restrict the characters allowed in paths.
    writer = rejected_df.select(
        url_encode("batch_id").alias("batch_id"), *columns
    ).write.partitionBy("batch_id")
    writer.options(
        **LOSSLESS_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_REJECTED_ROWS_PER_FILE
    ).csv(output_dir)


def read_rejected_rows(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the output of ``write_rejected_rows``. CSV cannot represent nulls, so they become empty strings."""
    schema = {
        **dict.fromkeys(_REJECT_EXPORT_COLUMNS, "string"),
        "Row Number": "bigint",
        "batch_id": "string",
    }
    df = (
        spark.read.schema(to_ddl(schema))
        .options(**LOSSLESS_CSV_OPTIONS, lineSep="\n")
        .csv(export_dir)
    )
    renamed_df = df.toDF(*_REJECT_EXPORT_COLUMNS.values(), "batch_id")
    return renamed_df.withColumn("batch_id", url_decode("batch_id")).fillna("")
