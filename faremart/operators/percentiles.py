"""Exact per-group percentiles of monetary amounts, without sorting a whole group or holding it in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, floor, lit, when

from faremart.operators.joins import join_summary

# Amounts have two decimal places, so a bucket of this width holds at most 100,000 distinct values.
BUCKET_WIDTH = 1000


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return each group's row count n as ``group_rows``, and its nearest-rank percentiles as ``p<percentile>``.

    A percentile is the amount at rank ceil(n * percentile / 100). The first scan counts rows per bucket to find
    each target rank's bucket and its offset within it. The second counts individual amounts in those buckets only.
    """
    bucketed = df.select(
        *group_cols,
        amount_col,
        floor(col(amount_col).cast("double") / BUCKET_WIDTH).alias("band"),
    )
    group_window = Window.partitionBy(*group_cols)
    bucket_window = Window.partitionBy(*group_cols, "band")
    row_counts = {
        "group_rows": F.sum("count").over(group_window),
        "rows_below": F.sum("count").over(group_window.orderBy("band")) - col("count"),
    }
    offsets = {}
    for percentile in percentiles:
        offset = call_function(
            "div", col("group_rows") * percentile + 99, lit(100)
        ) - col("rows_below")
        offsets[f"p{percentile}"] = when(offset.between(1, col("count")), offset)
    buckets = (
        bucketed.groupBy(*group_cols, "band")
        .count()
        .withColumns(row_counts)
        .withColumns(offsets)
    )
    target_buckets = buckets.dropna(how="all", subset=list(offsets)).drop(
        "count", "rows_below"
    )

    amount_counts = (
        join_summary(bucketed, target_buckets, [*group_cols, "band"])
        .groupBy(*target_buckets.columns, amount_col)
        .count()
    )
    return (
        amount_counts.withColumn(
            "reached", F.sum("count").over(bucket_window.orderBy(amount_col))
        )
        .groupBy(*group_cols, "group_rows")
        .agg(
            *[
                F.min(when(col("reached") >= col(name), col(amount_col))).alias(name)
                for name in offsets
            ]
        )
    )
