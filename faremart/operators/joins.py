"""Helpers for joins on potentially skewed keys, where one side is usually, but not always, small enough to broadcast.

Joins on a unique row key do not need these helpers and are left to Spark's planner.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from faremart.sources.scratch import materialize_measured

BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Join hash table overhead per row and per value, excluding variable-length data.
_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 16


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Build an aggregate expression that estimates the broadcast size in bytes. On-disk size can be far smaller."""
    variable_width_cols = [
        c.name
        for c in rows.schema
        if not isinstance(c.dataType, (NumericType, BooleanType, DatetimeType))
    ]
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)" for name in variable_width_cols
    ]
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_VALUE * len(rows.columns)
    return expr(f"coalesce(sum({' + '.join([f'{fixed_bytes}L', *length_exprs])}), 0)")


def is_broadcastable(df: DataFrame, size: int | None = None) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast. ``size`` is estimated if omitted."""
    return (
        df.agg(estimate_size_bytes(df)).first()[0] if size is None else size
    ) <= BROADCAST_MAX_BYTES


def broadcast_if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough.

    A larger DataFrame is shuffled, and adaptive query execution (AQE) splits the skewed partitions.
    """
    return broadcast(df) if is_broadcastable(df, size) else df


def materialize_join_side(summary: DataFrame) -> DataFrame:
    """Materialize a summary DataFrame and add a broadcast hint if it is small enough.

    If left lazy, its size would be known only after the large table had been shuffled for the join. AQE also
    cannot split a skewed partition when the other side of the join is an aggregate on the join key.
    """
    materialized, metrics = materialize_measured(
        summary, size=estimate_size_bytes(summary)
    )
    return broadcast_if_small(materialized, metrics["size"])


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key summary back to the rows."""
    return rows.join(materialize_join_side(summary), list(on), how)
