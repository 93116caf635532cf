"""Find onward flights within a layover window without joining arrivals to departures.

A range join grows quadratically with a hub's traffic. All layover windows have the same length, so when time is
bucketed into blocks of that length, each window is a suffix of one block plus a prefix of the next. Backward and
forward running aggregates (sweeps) over each airport's blocks then resolve all arrivals after one shuffle. If a
block is too large for one task, its sweeps are split into segments, identified by the ``stretch`` column.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from faremart.functions.times import from_micros, to_micros
from faremart.operators.joins import join_summary
from faremart.operators.running import assign_range_partitions
from faremart.schemas import FARE_COLUMN, ROW_KEY

# An event is an arrival at ``airport`` from ``other`` whose layover window starts at ``time``,
# or a departure from ``airport`` to ``other`` at ``time``.
_EVENT = ["time", "airport", "other"]
_SWEEP = ["block", "airport", "forward"]

# Sweeps are split only if an airport's approximate count of distinct events in a block exceeds this threshold.
MOST_EVENTS_PER_BLOCK = 200_000


def find_onward_flights(
    fares: DataFrame,
    min_layover: timedelta = timedelta(hours=1),
    max_layover: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Return each fare row's onward flight count, lowest fare and earliest departure, excluding return flights."""
    microsecond = timedelta(microseconds=1)
    arrivals = fares.select(
        *ROW_KEY,
        (to_micros(col("arrival_at")) + min_layover // microsecond).alias("time"),
        col("destination_code").alias("airport"),
        col("source_code").alias("other"),
    )
    departures = fares.select(
        FARE_COLUMN,
        to_micros(col("departure_at")).alias("time"),
        col("source_code").alias("airport"),
        col("destination_code").alias("other"),
    )

    width = (max_layover - min_layover) // microsecond
    traffic = arrivals.select(*_EVENT).union(departures.select(*_EVENT))
    approx_event_count = approx_count_distinct(
        xxhash64("time", "other"), rsd=0.2
    ).alias("events")
    block_sizes = traffic.groupBy(_floor_to_block(col("time"), width), "airport").agg(
        approx_event_count
    )
    within_limit = block_sizes.filter(col("events") > MOST_EVENTS_PER_BLOCK).isEmpty()
    events = _build_sweep_events(departures, arrivals, width)
    onward_summary = (
        _aggregate_half_windows(
            events.withColumn("stretch", lit(0))
            if within_limit
            else _split_sweeps_into_segments(events)
        )
        .groupBy(*_EVENT)
        .agg(
            F.sum("flights").alias("onward_rows"),
            F.min("fare").alias("cheapest_onward_bdt"),
            from_micros(F.min("departs")).alias("first_onward_at"),
        )
    )
    return join_summary(arrivals, onward_summary, _EVENT).drop(*_EVENT)


def _floor_to_block(timestamp: Column, width: int) -> Column:
    return timestamp - pmod(timestamp, lit(width))


def _build_sweep_events(
    departures: DataFrame, arrivals: DataFrame, width: int
) -> DataFrame:
    """Emit each distinct event once per sweep direction, with its ``block`` and its sort key, ``place``."""
    flights = departures.groupBy(*_EVENT).agg(
        count("*").alias("flights"), F.min(FARE_COLUMN).alias("fare")
    )
    events = flights.withColumn("departs", col("time")).unionByName(
        arrivals.select(*_EVENT).distinct().withColumn("flights", lit(0)),
        allowMissingColumns=True,
    )
    is_forward = col("forward")
    is_arrival = col("flights") == 0
    timestamp = col("time") + when(is_forward & is_arrival, width).otherwise(0)
    return events.withColumn("forward", explode(lit([False, True]))).withColumns(
        {
            "is_arrival": is_arrival,
            "block": _floor_to_block(timestamp, width),
            "place": when(is_forward, timestamp).otherwise(-timestamp),
        }
    )


def _split_sweeps_into_segments(events: DataFrame) -> DataFrame:
    """Range-partition long sweeps into segments.

    Each segment starts with one carry-over event per destination that aggregates the earlier segments' flights.
    """
    partitioned = assign_range_partitions(
        events, [*_SWEEP, "place", "is_arrival"], "stretch"
    )
    agg_funcs = {"flights": F.sum, "fare": F.min, "departs": F.min}
    partials = partitioned.groupBy(*_SWEEP, "other", "stretch").agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )
    sweep_bounds = partitioned.groupBy(*_SWEEP).agg(
        F.min("stretch").alias("first"), F.max("stretch").alias("last")
    )

    running_window = Window.partitionBy(*_SWEEP, "other").orderBy("stretch")
    carry_over_events = (
        join_summary(partials, sweep_bounds.filter("first < last"), _SWEEP)
        .withColumns(
            {name: func(name).over(running_window) for name, func in agg_funcs.items()}
        )
        .withColumn(
            "holds_until", coalesce(lead("stretch").over(running_window), "last")
        )
        .filter("stretch < holds_until")
        .withColumn("stretch", expr("explode(sequence(stretch + 1, holds_until))"))
        .select(*_SWEEP, "other", "stretch", *agg_funcs, lit(False).alias("is_arrival"))
    )
    # Carry-over events have a null ``place``, so they sort first.
    return partitioned.unionByName(carry_over_events, allowMissingColumns=True)


def _aggregate_half_windows(events: DataFrame) -> DataFrame:
    """Compute the flight count, lowest fare and earliest departure for each half of each arrival's layover window."""

    def running_window(*keys: str) -> WindowSpec:
        sweep_window = Window.partitionBy(*_SWEEP, "stretch", *keys).orderBy(
            "place", "is_arrival", "other"
        )
        return sweep_window.rowsBetween(Window.unboundedPreceding, 0)

    events = _running_min_excluding_returns(
        events, ("fare", "departs"), running_window()
    )
    onward_count = F.sum("flights").over(running_window()) - F.sum("flights").over(
        running_window("other")
    )
    return events.withColumn("flights", onward_count).filter("is_arrival")


def _running_min_excluding_returns(
    events: DataFrame, columns: tuple[str, ...], window: WindowSpec
) -> DataFrame:
    """Replace each column with its running minimum over events whose ``other`` differs from the current row's.

    This is the overall running minimum, unless that belongs to a flight back to the row's origin; then it is the
    minimum over the remaining destinations. To find the latter, compare each event with the previous minimum
    whenever their destinations differ, and take the running minimum of the larger value of each pair.
    """
    other = col("other")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    prev_min_columns, results = {}, {}
    for name in columns:
        value = col(name)
        prev_min = col(f"{name}_leader")
        prev_min_columns[f"{name}_leader"] = F.min(
            when(value.isNotNull(), struct(value, other))
        ).over(preceding_window)
        candidate = when(
            value.isNotNull() & (other != prev_min["other"]),
            greatest(value, prev_min[name]),
        )
        results[name] = when(other != prev_min["other"], prev_min[name]).otherwise(
            F.min(candidate).over(window)
        )
    return (
        events.withColumns(prev_min_columns)
        .withColumns(results)
        .drop(*prev_min_columns)
    )
