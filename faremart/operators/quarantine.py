"""Apply validation rules to build reject records, filter valid rows or count rejects.

The ``reasons`` column holds the sorted, comma-separated codes of the rules a row violates, and is empty for
valid rows. Duplicates have identical content, so every rule except the duplicate rule gives them the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    split,
    stack,
    to_json,
    when,
)

from faremart.functions.digests import content_digest
from faremart.operators.duplicates import (
    DUPLICATE_ROW,
    deduplicate_within_batch,
    build_duplicate_rejects,
)
from faremart.operators.joins import is_broadcastable
from faremart.operators.lookups import Lookups
from faremart.operators.rules import Rule, row_rules
from faremart.schemas import FIELDS, ROW_KEY
from faremart.settings import DEFAULT_SETTINGS, Settings
from faremart.sources.scratch import materialize


def reasons(rules: Sequence[Rule]) -> Column:
    """Build the ``reasons`` expression, which evaluates all the given rules in a single projection."""
    sorted_rules = sorted(rules, key=lambda rule: rule.code)
    return concat_ws(",", *[when(rule.broken, rule.code) for rule in sorted_rules])


def join_rule_lookups(
    raw: DataFrame, lookups: Lookups, rules: Sequence[Rule]
) -> DataFrame:
    """Match rows against the lookup tables, only for the fields that the rules require."""
    return lookups.match(
        raw, dict.fromkeys(field for rule in rules for field in rule.looks_up)
    )


def with_reject_reasons(
    raw: DataFrame, lookups: Lookups, rules: Sequence[Rule]
) -> DataFrame:
    """Add ``reasons`` to a batch or streaming DataFrame of raw rows. Does not check for duplicates."""
    return join_rule_lookups(raw, lookups, rules).select(
        *raw.columns, reasons(rules).alias("reasons")
    )


def filter_by_reasons(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows on a newly computed ``reasons`` column.

    With a plain filter, codegen would fuse the rules and downstream operators into one method too large for the JIT.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def build_violation_records(
    df: DataFrame, rules: Sequence[Rule], lookups: Lookups | None = None
) -> DataFrame:
    """Build one reject record per row and violated rule. Details and payloads are computed only for violations."""
    code = col("reason_code")
    code_matches = [code.eqNullSafe(rule.code) for rule in rules]

    def select_by_reason_code(rule_exprs: Sequence[Column]) -> Column:
        return coalesce(*map(when, code_matches, rule_exprs))

    return (
        (join_rule_lookups(df, lookups, rules) if lookups else df)
        .withColumn("reasons", reasons(rules))
        .selectExpr("*", "explode(split(nullif(reasons, ''), ',')) AS reason_code")
        .select(
            *ROW_KEY,
            code,
            select_by_reason_code([rule.detail for rule in rules]).alias(
                "reason_detail"
            ),
            to_json(select_by_reason_code([rule.payload for rule in rules])).alias(
                "payload"
            ),
        )
    )


def reject_records(
    raw: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULT_SETTINGS,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Return one record per violation of the twelve rules or ``extra_rules``. Duplicate rejects have no payload."""
    violations = build_violation_records(
        raw, [*row_rules(settings), *extra_rules], lookups
    )
    duplicates = build_duplicate_rejects(raw).select(
        *ROW_KEY, "reason_code", "reason_detail"
    )
    return violations.unionByName(duplicates, allowMissingColumns=True)


def concat_reason_codes(codes: Column) -> Column:
    """Format an array of reason codes as a sorted, comma-separated ``reasons`` string."""
    return array_join(sort_array(codes), ",")


def reasons_per_row(rejects: DataFrame) -> DataFrame:
    """Aggregate reject records into one ``reasons`` string per row key."""
    return rejects.groupBy(*ROW_KEY).agg(
        concat_reason_codes(collect_list("reason_code")).alias("reasons")
    )


def filter_valid_rows(
    raw: DataFrame,
    lookups: Lookups,
    rules: Sequence[Rule],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows that pass every rule, deduplicated within each batch by keeping the first occurrence.

    If only a few ``columns`` are requested, they are shuffled with the digests in a single scan. Otherwise,
    duplicates are first identified from digests and keys to avoid shuffling full rows.
    """
    valid_rows = filter_by_reasons(
        with_reject_reasons(raw, lookups, rules), col("reasons") == ""
    )
    if columns:
        return deduplicate_within_batch(valid_rows, columns)
    return exclude_rejects(
        valid_rows, materialize(build_duplicate_rejects(raw).select(*ROW_KEY))
    )


def exclude_rejects(
    raw: DataFrame, rejects: DataFrame, broadcast_keys: bool | None = None
) -> DataFrame:
    """Anti-join rows against stored rejects. By default, the reject keys are broadcast if they pass a size check."""
    reject_keys = rejects.select(*ROW_KEY)
    if is_broadcastable(reject_keys) if broadcast_keys is None else broadcast_keys:
        reject_keys = broadcast(reject_keys)
    # With the row number as the leading join key, a sort-merge join rarely has to compare batch IDs.
    return raw.join(reject_keys, list(reversed(ROW_KEY)), "left_anti")


def tally(
    raw: DataFrame,
    lookups: Lookups,
    by: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count ``rows_ingested`` and ``rows_rejected``, grouped by the ``by`` columns and ``reasons``.

    ``by`` may include the batch ID and any of the 17 fields. Row numbers are not needed because n identical rows
    contain n - 1 duplicates, so this scans once, shuffles only digests and avoids joining back to the input.
    """
    digest_counts = (
        with_reject_reasons(raw, lookups, row_rules(settings))
        .groupBy(content_digest(["batch_id", *FIELDS]), *by, "reasons")
        .count()
    )
    group_counts = digest_counts.groupBy(*by, "reasons").agg(
        count("*").alias("firsts"), F.sum(col("count") - 1).alias("repeats")
    )
    duplicate_reasons = concat_reason_codes(
        array_append(array_remove(split("reasons", ","), ""), DUPLICATE_ROW)
    )
    unpivot_expr = stack(
        lit(2), "reasons", "firsts", duplicate_reasons, "repeats"
    ).alias("reasons", "rows_ingested")
    return (
        group_counts.select(*by, unpivot_expr)
        .filter(col("rows_ingested") > 0)
        .withColumn(
            "rows_rejected",
            when(col("reasons") != "", col("rows_ingested")).otherwise(0),
        )
    )


def count_from_stored_rejects(raw: DataFrame, rejects: DataFrame) -> DataFrame:
    """Count ingested and rejected rows using stored rejects, without revalidating. Batch totals match ``tally``."""
    row_count = count("*")
    ingested = raw.groupBy("batch_id").agg(
        lit("").alias("reasons"), row_count.alias("rows_ingested")
    )
    rejected = (
        reasons_per_row(rejects)
        .groupBy("batch_id", "reasons")
        .agg(row_count.alias("rows_rejected"))
    )
    return ingested.unionByName(rejected, allowMissingColumns=True).fillna(0)


def count_by_reason(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Break down the output of ``tally`` by individual ``reason_code``, which is empty for valid rows.

    ``reject_records`` counts a row under each of its reasons. ``rows_ingested`` and ``rows_rejected`` count
    it under its first reason only, to avoid double counting.
    """
    exploded = counts.select(
        "*", posexplode(split("reasons", ",")).alias("place", "reason_code")
    )

    def sum_where(condition: Column, count_column: str) -> Column:
        return F.sum(when(condition, col(count_column)).otherwise(0))

    return exploded.groupBy(*by, "reason_code").agg(
        F.sum("rows_rejected").alias("reject_records"),
        sum_where(col("reasons") == col("reason_code"), "rows_rejected").alias(
            "sole_reason_rows"
        ),
        sum_where(col("place") == 0, "rows_ingested").alias("rows_ingested"),
        sum_where(col("place") == 0, "rows_rejected").alias("rows_rejected"),
    )
