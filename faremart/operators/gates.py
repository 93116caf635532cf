"""Data quality checks on batches and tables. Spark computes the metrics; ``enforce_``/``require_`` functions raise."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_from_entries,
    nullif,
    size,
    sort_array,
    split,
    struct,
    when,
)

from faremart.errors import (
    EmptyBatchError,
    ReconciliationError,
    RejectRateExceededError,
)
from faremart.functions.numbers import count_ratio
from faremart.operators.marts import MART_NAMES
from faremart.operators.quarantine import count_by_reason
from faremart.schemas import FACT_SCHEMA, ROW_KEY, TEXT_WIDTHS, TYPED_SCHEMA
from faremart.settings import DEFAULT_SETTINGS, Settings


def compute_reject_rates(
    counts_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each batch's row counts, rejects ``by_reason`` and reject rate. ``passed`` uses the unrounded rate."""
    has_reason = col("reason_code") != ""
    by_reason = collect_list(when(has_reason, struct("reason_code", "reject_records")))
    ingested = F.sum("rows_ingested")
    rejected = F.sum("rows_rejected")
    return (
        count_by_reason(counts_df, ["batch_id"])
        .groupBy("batch_id")
        .agg(
            ingested.alias("rows_ingested"),
            rejected.alias("rows_rejected"),
            F.sum("reject_records").alias("reject_records"),
            count_if(has_reason).cast("int").alias("distinct_reasons"),
            count_ratio(rejected, ingested, 6)
            .cast("decimal(7,6)")
            .alias("reject_rate"),
            (rejected <= ingested * lit(settings.reject_rate_threshold)).alias(
                "passed"
            ),
            map_from_entries(by_reason).alias("by_reason"),
        )
    )


def enforce_reject_threshold(
    ingested: int,
    rejected: int,
    by_reason: Mapping[str, int],
    settings: Settings = DEFAULT_SETTINGS,
) -> float:
    """Return a batch's reject rate, or raise if it exceeds the threshold. A rate equal to the threshold passes."""
    if ingested <= 0:
        raise EmptyBatchError("no rows landed")
    if not 0 <= rejected <= ingested:
        raise ReconciliationError(
            f"{rejected} of {ingested} rows cannot have been rejected"
        )
    if rejected > ingested * settings.reject_rate_threshold:
        ranked = sorted(by_reason.items(), key=lambda item: (-item[1], item[0]))
        raise RejectRateExceededError(
            f"{rejected} of {ingested} rows rejected: the rate {rejected / ingested:.6f} is above "
            f"{settings.reject_rate_threshold} ({', '.join(f'{code}={count}' for code, count in ranked)})"
        )
    return rejected / ingested


_METRICS = {
    "min": F.min,
    "max": F.max,
    "nulls": lambda column: count_if(isnull(column)),
}


@dataclass(frozen=True)
class Assertion:
    """A column check that passes when ``holds(measure(column), bound)`` is true. ``measure`` is min, max or nulls."""

    column: str
    measure: str
    holds: Callable[[Column, float], Column]
    bound: float


# Assertions that every batch of typed fares must satisfy.
FARE_ASSERTIONS = (
    Assertion("base_fare_bdt", "min", operator.ge, 0),
    Assertion("base_fare_bdt", "nulls", operator.eq, 0),
    Assertion("tax_surcharge_bdt", "min", operator.ge, 0),
    Assertion("total_fare_reported_bdt", "min", operator.gt, 0),
    Assertion("days_before_departure", "min", operator.ge, 0),
    Assertion("duration_hrs", "min", operator.gt, 0),
    Assertion("stopover_count", "min", operator.ge, 0),
    Assertion("stopover_count", "max", operator.le, 2),
)


def _evaluate_assertion(assertion: Assertion) -> Column:
    """Build an aggregate expression for an assertion's observed value and result. A null metric fails."""
    observed = _METRICS[assertion.measure](assertion.column)
    return struct(
        lit(assertion.column).alias("column_name"),
        lit(assertion.measure).alias("measure"),
        observed.cast("decimal(18,4)").alias("observed"),
        assertion.holds(observed, assertion.bound).eqNullSafe(True).alias("passed"),
    )


def check_columns(
    typed_df: DataFrame, assertions: Sequence[Assertion] = FARE_ASSERTIONS
) -> DataFrame:
    """Evaluate all assertions in a single pass, returning one row per batch and assertion."""
    results = typed_df.groupBy("batch_id").agg(
        array(*map(_evaluate_assertion, assertions)).alias("outcomes")
    )
    return results.select("batch_id", inline("outcomes"))


# SQL predicates that detect storage constraint violations, keyed by (column, violation type).
_STORAGE_VIOLATION_CONDITIONS = {
    **{(name, "no_value"): f"{name} IS NULL" for name in TYPED_SCHEMA},
    **{
        (name, "too_long"): f"octet_length({name}) > {n} AND length({name}) > {n}"
        for name, n in TEXT_WIDTHS.items()
    },
}


@cache
def storage_problems() -> Column:
    """Return a typed row's storage violations as comma-separated ``column:problem`` pairs; empty if none."""
    return concat_ws(
        ",",
        *[
            when(expr(predicate), ":".join(key))
            for key, predicate in _STORAGE_VIOLATION_CONDITIONS.items()
        ],
    )


def find_storage_violations(typed_df: DataFrame) -> DataFrame:
    """Return one row per null value, oversized string or duplicate key. Parquet enforces none of these constraints."""
    violations = split(nullif(col("problems"), lit("")), ",")
    value_violations = typed_df.withColumn("problems", storage_problems()).select(
        *ROW_KEY, explode(violations).alias("found")
    )
    duplicates = typed_df.groupBy(*reversed(ROW_KEY)).count().filter("count > 1")
    key_violations = duplicates.select(
        *ROW_KEY, lit("raw_row_num:repeated_key").alias("found")
    )
    parts = split("found", ":")
    return value_violations.union(key_violations).select(
        *ROW_KEY, parts[0].alias("column_name"), parts[1].alias("problem")
    )


def find_failed_batches(
    typed_df: DataFrame, assertions: Sequence[Assertion] = FARE_ASSERTIONS
) -> DataFrame:
    """Return one row per failed batch, with an ``unstorable`` flag and its error messages in ``failures``.

    One scan runs all value checks. A second reads only the key columns to find duplicates.
    """
    counts_sql = ", ".join(
        f"('{name}: {violation}', count_if({predicate}))"
        for (name, violation), predicate in _STORAGE_VIOLATION_CONDITIONS.items()
    )
    metrics = typed_df.groupBy("batch_id").agg(
        expr(f"array({counts_sql}) AS counts"),
        array(*map(_evaluate_assertion, assertions)).alias("outcomes"),
    )
    failure_exprs = [
        "transform(filter(counts, c -> c.col2 > 0), c -> (true, concat(c.col1, ' in ', c.col2, ' rows')))"
    ]
    if assertions:
        message_sql = "format_string('%s: %s is %s', o.column_name, o.measure, string(o.observed))"
        failure_exprs.append(
            f"transform(filter(outcomes, o -> NOT o.passed), o -> (false, {message_sql}))"
        )
    duplicates = (
        typed_df.groupBy(*reversed(ROW_KEY))
        .count()
        .filter("count > 1")
        .groupBy("batch_id")
        .count()
    )
    return (
        metrics.selectExpr(
            "batch_id",
            f"inline(concat({', '.join(failure_exprs)})) AS (unstorable, failure)",
        )
        .union(
            duplicates.selectExpr(
                "batch_id",
                "true",
                "concat('raw_row_num: repeated_key in ', count, ' rows')",
            )
        )
        .groupBy("batch_id")
        .agg(
            bool_or("unstorable").alias("unstorable"),
            sort_array(collect_list("failure")).alias("failures"),
        )
    )


def schema_drift(
    live_columns: DataFrame, expected_columns: Sequence[str] = tuple(FACT_SCHEMA)
) -> DataFrame:
    """Compare each site's catalog columns (``live``) with the expected column names and order."""
    ordered_columns = sort_array(
        collect_list(struct("ordinal_position", "column_name"))
    )
    sites = live_columns.groupBy("site_name").agg(
        ordered_columns["column_name"].alias("live")
    )
    actual = col("live")
    expected = lit(list(expected_columns))
    missing = array_except(expected, actual)
    extra = F.filter(actual, lambda name: ~name.isin(*expected_columns))
    return sites.select(
        "site_name",
        (actual == expected).alias("passed"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        ((actual != expected) & (size(missing) + size(extra) == 0)).alias(
            "order_differs"
        ),
        actual,
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and total ``bookings`` for each table."""

    def count_rows(name: str, table: DataFrame) -> DataFrame:
        bookings = F.sum("bookings") if "bookings" in table.columns else F.count("*")
        return table.agg(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            coalesce(bookings, lit(0)).alias("bookings"),
        )

    return reduce(
        DataFrame.union, [count_rows(name, table) for name, table in tables.items()]
    )


_MART_COUNT_COLUMNS = dict(
    zip(
        MART_NAMES,
        ("fare_mart_rows", "season_mart_rows", "bookings_mart_rows", "route_mart_rows"),
    )
)


def reconcile_row_counts(
    fact: DataFrame, marts: Mapping[str, DataFrame], expected_rows: int
) -> DataFrame:
    """Return one row with the counts from the written fact table and marts, and the reconciliation ``verdict``."""

    def get_metric(table_name: str, metric: str = "row_count") -> Column:
        return F.max(when(col("table_name") == table_name, col(metric)))

    total_bookings = get_metric("kpi_bookings_by_airline", "bookings")
    verdict = (
        when(F.min("row_count") == 0, "empty_table")
        .when(get_metric("fact") != expected_rows, "fact_count")
        .when(total_bookings != expected_rows, "booking_sum")
        .otherwise("ok")
    )
    return count_table_rows({"fact": fact, **marts}).agg(
        get_metric("fact").alias("fact_rows"),
        *[
            get_metric(mart).alias(column)
            for mart, column in _MART_COUNT_COLUMNS.items()
        ],
        total_bookings.alias("booked"),
        verdict.alias("verdict"),
    )


def require_reconciled(
    fact: DataFrame, marts: Mapping[str, DataFrame], expected_rows: int
) -> dict[str, int]:
    """Return each mart's row count. Raise if a table is empty or the totals do not match ``expected_rows``."""
    result = reconcile_row_counts(fact, marts, expected_rows).first()
    if result.verdict != "ok":
        raise ReconciliationError(
            f"{expected_rows} rows were transferred, but found {result.asDict()}"
        )
    return {mart: result[column] for mart, column in _MART_COUNT_COLUMNS.items()}
