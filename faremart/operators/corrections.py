"""Apply the data owner's corrections feed to stored fares.

Updates overwrite the amounts they specify, ordered by timestamp and then id. A delete removes its row permanently.
The feed may contain duplicates, and any number of corrections for the same row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from faremart.operators.running import (
    running_max,
    with_running_aggregates_by_range,
    total,
)
from faremart.schemas import AMOUNT_COLUMNS, ROW_KEY
from faremart.sources.scratch import materialize

_KEY_COLUMNS = list(ROW_KEY)
_ORDER_COLUMNS = ("corrected_at", "correction_id")


def _is_valid_change_type() -> Column:
    return col("change_type").isin("update", "delete").eqNullSafe(True)


def _get_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return deduplicated updates and deletes with a non-null row key. Corrections sharing an id are identical."""
    return (
        corrections.filter(_is_valid_change_type())
        .dropna(subset=_KEY_COLUMNS)
        .distinct()
    )


def _with_order_key(amount_column: str) -> Column:
    """Wrap an updated amount in a struct that starts with its sort key, so that ``max`` picks the latest."""
    is_updated = (col("change_type") == "update") & col(amount_column).isNotNull()
    return when(is_updated, struct(*_ORDER_COLUMNS, col(amount_column).alias("amount")))


def compute_net_changes(
    corrections: DataFrame, existing_changes: DataFrame | None = None
) -> DataFrame:
    """Return the ``updates`` and ``deletes`` counts and latest amounts per row key, using map-side aggregation.

    ``existing_changes`` merges in the net changes of a disjoint set of corrections, which may be older or newer.
    """
    changes = _get_valid_corrections(corrections).select(
        *_KEY_COLUMNS,
        (col("change_type") == "update").cast("long").alias("updates"),
        (col("change_type") == "delete").cast("long").alias("deletes"),
        *[
            _with_order_key(amount).alias(f"latest_{amount}")
            for amount in AMOUNT_COLUMNS
        ],
    )
    if existing_changes is not None:
        changes = changes.unionByName(existing_changes.select(*changes.columns))
    return changes.groupBy(*_KEY_COLUMNS).agg(
        F.sum("updates").alias("updates"),
        F.sum("deletes").alias("deletes"),
        *[
            F.max(f"latest_{amount}").alias(f"latest_{amount}")
            for amount in AMOUNT_COLUMNS
        ],
    )


def apply_net_changes(
    fares: DataFrame, net_changes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join net changes to their fare rows and replace the stored amounts with the corrected ones."""
    amounts = {
        amount: coalesce(f"latest_{amount}.amount", amount) for amount in AMOUNT_COLUMNS
    }
    return fares.join(net_changes, _KEY_COLUMNS, how).withColumns(amounts)


def apply_corrections(fares: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the non-deleted fare rows with their final amounts and the number of updates applied to each."""
    net_changes = compute_net_changes(corrections)
    active_fares = apply_net_changes(fares, net_changes).filter(
        zeroifnull("deletes") == 0
    )
    temp_columns = [name for name in net_changes.columns if name not in _KEY_COLUMNS]
    return active_fares.withColumn("updates_applied", zeroifnull("updates")).drop(
        *temp_columns
    )


def set_aside(fares: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the distinct corrections with an unknown change type or no matching row, each with its ``reason``."""
    # A small feed can be broadcast, so the semi join filters the fares without shuffling them.
    matched_keys = fares.select(*_KEY_COLUMNS).join(
        corrections.select(*_KEY_COLUMNS).distinct(), _KEY_COLUMNS, "left_semi"
    )
    orphans = corrections.filter(_is_valid_change_type()).join(
        matched_keys, _KEY_COLUMNS, "left_anti"
    )
    return (
        corrections.filter(~_is_valid_change_type())
        .withColumn("reason", lit("unknown_type"))
        .unionByName(orphans.withColumn("reason", lit("no_such_row")))
        .distinct()
    )


def build_version_history(fares: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return every version of each fare row with its validity interval (SCD Type 2). Version 0 is the stored row."""
    is_delete = col("change_type") == "delete"
    history = with_running_aggregates_by_range(
        _get_valid_corrections(corrections),
        group=_KEY_COLUMNS,
        order=_ORDER_COLUMNS,
        version_no=total(lit(1)),
        deletes=total(is_delete.cast("long")),
        **{
            f"latest_{amount}": running_max(_with_order_key(amount))
            for amount in AMOUNT_COLUMNS
        },
    )
    # Each correction up to and including the first delete closes a version; all but that delete open a new one.
    effective_changes = materialize(
        history.filter(col("deletes") == is_delete.cast("long")).drop(*AMOUNT_COLUMNS)
    )
    version_ends = effective_changes.selectExpr(
        *_KEY_COLUMNS, "version_no - 1 AS version_no", "corrected_at AS valid_to"
    )

    stored = fares.select(*_KEY_COLUMNS, *AMOUNT_COLUMNS)
    updated = apply_net_changes(stored, effective_changes.filter(~is_delete), "inner")
    versions = stored.withColumn("version_no", lit(0)).unionByName(
        updated, allowMissingColumns=True
    )
    return versions.join(version_ends, [*_KEY_COLUMNS, "version_no"], "left").select(
        *_KEY_COLUMNS,
        col("version_no").cast("int"),
        "correction_id",
        col("corrected_at").alias("valid_from"),
        "valid_to",
        *AMOUNT_COLUMNS,
    )
