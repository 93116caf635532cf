"""Running aggregates over groups that are too large for one task.

A plain window sends a whole group to one task. Here each group is split into ordered blocks: one window runs
within each block, and a second, over one row per block, accumulates the results of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from faremart.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregation and a function that combines its in-block result with the nullable result of preceding blocks."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum."""
    return RunningAggregate(
        value,
        F.sum,
        lambda block_sum, prefix_sum: block_sum + coalesce(prefix_sum, lit(0)),
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    block: Sequence[str],
    order: Sequence[str],
    worth_keeping: Column | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add a column for each measure, aggregated from the start of the group through the current row.

    Rows within a group are ordered by ``block``, then ``order``. Group and block columns must not be null.
    ``worth_keeping`` is an optional boolean aggregate evaluated per block. If given, a block is kept only when
    it is true or the group has an earlier block. Other blocks are pruned before their rows are sorted.
    """
    keys = [*group, *block]
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_window = (
        Window.partitionBy(*group)
        .orderBy(*block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keep_condition, join_type = (
        (lit(False), "left") if worth_keeping is None else (worth_keeping, "inner")
    )

    block_aggs = [m.aggregate(m.value).alias(name) for name, m in measures.items()]
    prefix_aggs = [
        m.aggregate(col(name)).over(prefix_window).alias(name)
        for name, m in measures.items()
    ]
    # Most groups fit in a single block and have no prefix to add, so this side of the join is small.
    block_prefixes = (
        rows.groupBy(*keys)
        .agg(keep_condition.alias("_keep"), *block_aggs)
        .select(
            *keys,
            *prefix_aggs,
            (col("_keep") | (count("*").over(prefix_window) > 0)).alias("_keep"),
        )
        .filter("_keep")
        .drop("_keep")
    )
    return rows.join(block_prefixes, keys, join_type).withColumns(
        {
            name: m.combine(m.aggregate(m.value).over(cumulative_window), col(name))
            for name, m in measures.items()
        }
    )


def assign_range_partitions(
    rows: DataFrame, order: Sequence[str], partition_column: str
) -> DataFrame:
    """Range-partition the rows by ``order`` and add the partition ID as ``partition_column``.

    Range boundaries are sampled, so the result is materialized to give every consumer the same partitions.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(
            partition_column, spark_partition_id()
        )
    )


def with_running_aggregates_by_range(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Apply ``with_running_aggregates`` over range partitions, for a sort order that has no natural blocks."""
    return with_running_aggregates(
        assign_range_partitions(rows, [*group, *order], "_range"),
        group,
        ["_range"],
        order,
        **measures,
    ).drop("_range")
