"""Read the two lookup tables from a data directory, a warehouse or manually maintained CSV files."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from faremart.errors import InvalidHeaderError, MissingFileError
from faremart.operators.lookups import Lookups
from faremart.sources.exports import LOSSLESS_CSV_OPTIONS
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Warehouse


def read_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Read the lookup tables from a data directory."""
    return Lookups.from_text(
        read_table(spark, data_dir, "ref_airports"),
        read_table(spark, data_dir, "ref_allowed_values"),
    )


def read_raw_with_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lookups]:
    """Read a data directory's raw fares and the lookup tables used to validate them."""
    return read_table(spark, data_dir, "raw_fares"), read_lookups(spark, data_dir)


def read_published_lookups(warehouse: Warehouse) -> Lookups:
    """Read the lookup tables published in a warehouse."""
    return Lookups(warehouse.read("airports"), warehouse.read("allowed_values"))


def read_lookup_csv(
    spark: SparkSession, path: str, columns: Iterable[str]
) -> DataFrame:
    """Read the given columns as strings from a CSV file with a header."""
    try:
        lookup_df = spark.read.options(**LOSSLESS_CSV_OPTIONS).csv(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingFileError(f"no lookup file at {path}") from None
        raise
    missing_columns = [name for name in columns if name not in lookup_df.columns]
    if missing_columns:
        raise InvalidHeaderError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    return lookup_df.select(*columns)
