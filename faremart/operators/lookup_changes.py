"""Apply a change feed of upserts and deletes to the lookup tables, and run point-in-time lookups.

Both lookups are represented as one table of entries: a lower-cased ``field_name`` (``airport`` for airports), an
upper-cased ``lookup_value``, and a ``lookup_detail`` holding the airport name or the label's numeric equivalent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    lower,
    struct,
    upper,
    when,
)

from faremart.functions.numbers import parse_smallint
from faremart.functions.text import normalize_airport_code, trim_to_null
from faremart.operators.joins import materialize_join_side
from faremart.operators.lookups import AIRPORT_FIELD, Lookups
from faremart.operators.running import running_max, with_running_aggregates_by_range
from faremart.schemas import ROUTE_KEY, ROW_KEY
from faremart.sources.scratch import materialize

ENTRY_KEY = ["field_name", "lookup_value"]

# Maximum versions per airport for using a range join, which compares a row with every version of its airport.
FEW_VERSIONS = 32


def _normalize_entries(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "field_name": lower(trim_to_null("field_name")),
            "lookup_value": upper(trim_to_null("lookup_value")),
            "lookup_detail": trim_to_null("lookup_detail"),
        }
    )


def build_initial_entries(
    airports: DataFrame, allowed_values: DataFrame | None = None
) -> DataFrame:
    """Combine the raw string lookups into one table, deduplicated by keeping the minimum detail per key."""
    entries = airports.select(lit(AIRPORT_FIELD), "airport_code", "airport_name")
    if allowed_values is not None:
        entries = entries.union(
            allowed_values.select("field_name", "allowed_value", "numeric_equivalent")
        )
    entries = _normalize_entries(entries.toDF(*ENTRY_KEY, "lookup_detail")).dropna(
        subset=ENTRY_KEY
    )
    return entries.groupBy(*ENTRY_KEY).agg(
        F.min("lookup_detail").alias("lookup_detail")
    )


def validate_changes(changes: DataFrame) -> DataFrame:
    """Normalize the changes and add a rejection ``reason``, which is null for valid changes."""
    reason = (
        when(col("field_name").isNull() | col("lookup_value").isNull(), "no_key")
        .when(col("change_type").isin("upsert", "delete"), None)
        .otherwise("unknown_type")
    )
    return (
        _normalize_entries(changes)
        .withColumn("change_type", trim_to_null("change_type"))
        .withColumn("reason", reason)
    )


def _build_state_history(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every ``state`` of each entry. States sort chronologically; initial entries have a null timestamp."""
    initial_events = entries.select(
        *ENTRY_KEY, "lookup_detail", lit("upsert").alias("change_type")
    )
    events = initial_events.unionByName(
        validate_changes(changes).filter(col("reason").isNull()),
        allowMissingColumns=True,
    )
    is_listed = (col("change_type") == "upsert").alias("is_listed")
    return events.select(
        *ENTRY_KEY,
        struct("changed_at", "change_id", is_listed, "lookup_detail").alias("state"),
    )


def apply_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all upserts and deletes, returning each remaining entry with its latest ``change_id``, if any."""
    latest = (
        _build_state_history(entries, changes)
        .groupBy(*ENTRY_KEY)
        .agg(F.max("state").alias("state"))
    )
    return latest.filter("state.is_listed").select(
        *ENTRY_KEY, "state.lookup_detail", "state.change_id"
    )


def entries_to_lookups(entries: DataFrame, before: Lookups) -> Lookups:
    """Convert entries to ``Lookups`` for the validation rules. Existing airports keep their roles; new ones get both."""
    roles = ("is_origin", "is_destination")
    existing_roles = before.airports.groupBy("airport_code").agg(
        *[bool_or(role).alias(role) for role in roles]
    )
    is_airport = col("field_name") == AIRPORT_FIELD
    airports = entries.filter(is_airport).selectExpr(
        "lookup_value AS airport_code", "lookup_detail AS airport_name"
    )
    allowed_values = entries.filter(~is_airport).select(
        "field_name",
        col("lookup_value").alias("allowed_value"),
        parse_smallint(col("lookup_detail")).alias("numeric_equivalent"),
    )
    return Lookups(
        airports.join(existing_roles, "airport_code", "left").fillna(True),
        allowed_values,
    )


def lookup_airports_as_of_ingest(
    raw: DataFrame, entries: DataFrame, changes: DataFrame
) -> DataFrame:
    """Look up whether each raw row's two airports were listed as of ``ingested_at``, and under which names."""
    versions = materialize(
        _build_state_history(entries, changes)
        .filter(col("field_name") == AIRPORT_FIELD)
        .groupBy(
            col("lookup_value").alias("code"), col("state.changed_at").alias("time")
        )
        .agg(F.max("state").alias("state"))
    )
    rows = raw.select(
        *ROW_KEY,
        "ingested_at",
        *[normalize_airport_code(code).alias(code) for code in ROUTE_KEY],
    )
    if versions.groupBy("code").count().filter(col("count") > FEW_VERSIONS).isEmpty():
        airport_states, time_condition = _build_validity_intervals(versions)
    else:
        airport_states, time_condition = _build_as_of_snapshots(versions, rows)

    for role in ("source", "destination"):
        is_listed = coalesce("state.is_listed", lit(False))
        rows = rows.join(
            airport_states,
            (col(f"{role}_code") == col("code")) & time_condition,
            "left",
        ).select(
            *rows.columns,
            is_listed.alias(f"{role}_known"),
            when(is_listed, col("state.lookup_detail")).alias(f"{role}_listed_name"),
        )
    return rows.drop("ingested_at", *ROUTE_KEY)


def _build_validity_intervals(versions: DataFrame) -> tuple[DataFrame, Column]:
    """Return each version's validity interval and the range join condition. This avoids shuffling the fare rows."""
    intervals = versions.withColumn(
        "until", lead("time").over(Window.partitionBy("code").orderBy("time"))
    )
    time_condition = expr(
        "(time IS NULL OR time <= ingested_at) AND (until IS NULL OR ingested_at < until)"
    )
    return materialize_join_side(intervals), time_condition


def _build_as_of_snapshots(
    versions: DataFrame, rows: DataFrame
) -> tuple[DataFrame, Column]:
    """Forward-fill each airport's state to the rows' ingest times. Return the snapshots and the join condition."""
    lookup_times = rows.select(
        explode(array(*ROUTE_KEY)).alias("code"), col("ingested_at").alias("time")
    )
    timeline = versions.unionByName(
        lookup_times.dropna().distinct(), allowMissingColumns=True
    )
    forward_filled = with_running_aggregates_by_range(
        timeline.withColumn("is_question", col("state").isNull()),
        group=["code"],
        order=["time", "is_question"],
        current=running_max(col("state")),
    )
    snapshots = forward_filled.filter("is_question").select(
        "code", "time", col("current").alias("state")
    )
    return materialize_join_side(snapshots), col("time") == col("ingested_at")
