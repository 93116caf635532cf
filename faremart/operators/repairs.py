"""Propose repairs for rejected rows that normalize a value's format without changing its meaning.

Ambiguous values, such as decimal commas, day-first dates and misspelled labels, are left unchanged.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lower,
    regexp_replace,
    struct,
    when,
)

from faremart.functions.text import strip
from faremart.operators.joins import materialize_join_side
from faremart.operators.lookups import Lookups
from faremart.operators.quarantine import filter_by_reasons, with_reject_reasons
from faremart.operators.rules import row_rules
from faremart.schemas import (
    CATEGORY_FIELDS,
    FIELDS,
    RAW_AMOUNT_COLUMNS,
    ROUTE_KEY,
    ROW_KEY,
)
from faremart.sources.scratch import materialize

# Regex (pattern, replacement) pairs.
_NUMBER_REWRITES = (
    (r"\A([+-]?)\.([0-9]+)\z", "$1\\0.$2"),
    (r"\A([+-]?[0-9]+)\.\z", "$1"),
    # A comma is unambiguously a thousands separator only if a decimal point follows.
    (r"(?<=[0-9]),(?=[0-9]{3}(,[0-9]{3})*\.[0-9]+\z)", ""),
)
_TIME_REWRITES = ((r"\A([0-9-]{10})[T ]([0-9:]{8})(\.0+)?\z", "$1 $2"),)

_NUMERIC_FIELDS = (*RAW_AMOUNT_COLUMNS, "duration_hrs", "days_before_departure")
_TIMESTAMP_FIELDS = ("departure_datetime", "arrival_datetime")


def _apply_rewrites(field: str, rewrites: tuple[tuple[str, str], ...]) -> Column:
    return reduce(
        lambda text, rewrite: regexp_replace(text, *rewrite), rewrites, strip(field)
    )


def _normalize_label(label: str) -> Column:
    """Lowercase the label and remove whitespace, hyphens and a trailing period."""
    return regexp_replace(lower(label), r"(?U)[\s-]|\.\z", "")


def apply_repairs(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Normalize numbers and timestamps to the feed's format, and unmatched codes and labels to their lookup form."""
    normalized_labels = lookups.allowed_values.groupBy(
        lower("field_name").alias("field_name"),
        _normalize_label("allowed_value").alias("bare"),
    ).agg(
        F.min("allowed_value").alias("listed"),
        count_distinct(lower("allowed_value")).alias("meanings"),
    )
    label_lookup = materialize_join_side(
        normalized_labels.filter("meanings = 1 AND bare != ''").drop("meanings")
    )

    def replace_if_unmatched(field: str, replacement: Column) -> Column:
        return coalesce(when(~col(f"{field}_listed"), replacement), field)

    df = lookups.match(raw, (*ROUTE_KEY, *CATEGORY_FIELDS))
    for field in CATEGORY_FIELDS:
        join_condition = (col("field_name") == field) & (
            col("bare") == _normalize_label(field)
        )
        df = df.join(label_lookup, join_condition, "left").withColumn(
            field, replace_if_unmatched(field, col("listed"))
        )
        df = df.drop(*label_lookup.columns)
    repaired_columns = {
        **{field: replace_if_unmatched(field, strip(field)) for field in ROUTE_KEY},
        **{
            field: _apply_rewrites(field, _NUMBER_REWRITES) for field in _NUMERIC_FIELDS
        },
        **{
            field: _apply_rewrites(field, _TIME_REWRITES) for field in _TIMESTAMP_FIELDS
        },
    }
    return df.withColumns(repaired_columns).select(*raw.columns)


def propose_repairs(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one record per changed value for invalid rows that would pass every row-level rule once repaired."""
    rejected = materialize(
        filter_by_reasons(
            with_reject_reasons(raw, lookups, row_rules()), col("reasons") != ""
        )
    )
    with_originals = rejected.withColumn("before", struct("reasons", *FIELDS)).drop(
        "reasons"
    )
    repaired = with_reject_reasons(
        apply_repairs(with_originals, lookups), lookups, row_rules()
    )
    stack_args = ", ".join(
        f"'{field}', before.{field}, if(reasons = '', {field}, NULL)"
        for field in FIELDS
    )
    unpivot_expr = f"stack({len(FIELDS)}, {stack_args}) AS (column_name, raw_value, repaired_value)"
    return repaired.selectExpr(*ROW_KEY, "before.reasons", unpivot_expr).filter(
        "raw_value != repaired_value"
    )
