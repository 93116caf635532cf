"""Helpers for ordering and comparing a table's batches. Batches are ordered by id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, lag, lead, lit, stack


def get_latest_batch_ids(df: DataFrame, num_batches: int = 1) -> list[str]:
    """Return the latest ``num_batches`` batch ids in descending order."""
    latest_batches = (
        df.select("batch_id").distinct().orderBy(desc("batch_id")).take(num_batches)
    )
    return [row.batch_id for row in latest_batches]


def split_latest_batches(
    df: DataFrame, num_batches: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the earlier batches and the latest ``num_batches``. Both filters are pushed down to the scan."""
    is_latest = col("batch_id").isin(get_latest_batch_ids(df, num_batches))
    return df.filter(~is_latest), df.filter(is_latest)


def build_batch_sequence(df: DataFrame) -> DataFrame:
    """Return one row per batch with its row count, the previous batch's id and row count, and the next batch's id."""
    window = Window.orderBy("batch_id")
    batches = df.groupBy("batch_id").agg(count("*").alias("batch_rows"))
    return batches.withColumns(
        {
            "previous_batch_id": lag("batch_id").over(window),
            "previous_batch_rows": lag("batch_rows").over(window),
            "next_batch_id": lead("batch_id").over(window),
        }
    )


def assign_batch_comparisons(df: DataFrame, batch_sequence: DataFrame) -> DataFrame:
    """Emit each row once for each pair of consecutive batches it belongs to (at most two).

    In the result, ``batch_id`` and ``previous_batch_id`` identify the pair, and ``is_later`` gives the row's side.
    Grouping by them compares all consecutive batches in one shuffle, without a self-join.
    """
    comparisons = stack(
        lit(2),
        "batch_id",
        "previous_batch_id",
        lit(True),
        "next_batch_id",
        "batch_id",
        lit(False),
    )
    data_columns = [name for name in df.columns if name != "batch_id"]
    return (
        df.join(batch_sequence, "batch_id")
        .select(
            *data_columns,
            comparisons.alias("batch_id", "previous_batch_id", "is_later")
        )
        .dropna(subset=["batch_id", "previous_batch_id"])
    )
