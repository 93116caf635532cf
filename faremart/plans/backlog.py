"""Process a backlog of refreshes in bulk.

Each full refresh overwrites the previous one, so running a backlog sequentially would mostly write tables
that are never read. These jobs compute all outcomes in shared passes and write only the final state.
"""

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    length,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from faremart.functions.times import utc_now
from faremart.operators import gates
from faremart.operators.joins import join_summary, broadcast_if_small
from faremart.operators.lookups import Lookups
from faremart.operators.marts import fact_to_cells, aggregate_cells
from faremart.operators.quarantine import count_from_stored_rejects, exclude_rejects
from faremart.operators.staging import fare_gap, staged_rows, to_typed_rows
from faremart.plans.refresh import Refresh, Summary, attempt
from faremart.plans.rejects import publish_rejects
from faremart.schemas import MONEY_TOTAL_TYPE, ROUTE_KEY, TEXT_WIDTHS
from faremart.settings import DEFAULT_SETTINGS, RELAXED_SETTINGS, Settings
from faremart.sources.archive import read_archived_delivery
from faremart.sources.extracts import Delivery
from faremart.sources.lookups import read_raw_with_lookups, read_lookups
from faremart.sources.scratch import materialize, temporary_folder
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_NOT_LANDED_STATUSES = ("bad_parameter", "no_file", "bad_header", "malformed_file")


def stage_passing_batches(
    warehouse: Warehouse,
    raw: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULT_SETTINGS,
    resume: bool = False,
) -> DataFrame:
    """Stage the batches that pass the reject rate gate, using stored rejects instead of revalidating rows.

    Use ``resume`` to override a gate: it skips batches that already passed and appends to staging instead of
    overwriting it. Returns ``gate_decisions``, with one row per batch and attempt.
    """
    rejects = warehouse.read("rejects")
    decisions = gates.compute_reject_rates(
        count_from_stored_rejects(raw, rejects), settings
    )
    attempt_no = 1
    if resume:
        attempt_no += len(warehouse.tables()["gate_decisions"].parts)
        decisions = decisions.join(
            warehouse.read("gate_decisions").filter("passed"), "batch_id", "left_anti"
        )

    with warehouse.release() as release:
        write = release.append if resume else release.replace
        write("gate_decisions", decisions.withColumn("attempt_no", lit(attempt_no)))
        passing_batches = release.read("gate_decisions").filter(
            col("passed") & (col("attempt_no") == attempt_no)
        )
        batch_rows = raw.join(
            broadcast_if_small(passing_batches.select("batch_id")),
            "batch_id",
            "left_semi",
        )
        typed_rows = to_typed_rows(
            exclude_rejects(batch_rows, rejects), lookups, settings
        )
        staged_count = write("staging", typed_rows.withColumn("loaded_at", utc_now()))
    log.info(
        "staged %d rows at a reject threshold of %s",
        staged_count,
        settings.reject_rate_threshold,
    )
    return release.read("gate_decisions")


def refresh_batches(
    warehouse: Warehouse,
    raw: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate each landed batch as a full refresh and publish the latest that passes. Returns one row per batch."""
    publish_rejects(warehouse, raw, lookups, settings)
    decisions = stage_passing_batches(warehouse, raw, lookups, settings)
    staging = warehouse.read("staging")

    metrics = {
        "fact_rows": F.sum("bookings"),
        "total_fare_bdt": F.sum("fare_sum").cast(MONEY_TOTAL_TYPE),
        "airlines": count_distinct("airline"),
        "seasons": count_distinct("seasonality"),
        "routes": count_distinct(*ROUTE_KEY),
    }
    cells = aggregate_cells(
        fact_to_cells(staging), ["batch_id", "airline", "seasonality", *ROUTE_KEY]
    )
    batch_metrics = cells.groupBy("batch_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    status = (
        when(~col("passed"), "blocked")
        .when(col("unstorable"), "unstorable")
        .when(col("failures").isNotNull() | col("fact_rows").isNull(), "failed_checks")
        .otherwise("published")
    )
    outcomes = materialize(
        decisions.join(gates.find_failed_batches(staging), "batch_id", "left")
        .join(batch_metrics, "batch_id", "left")
        .select(
            "batch_id",
            status.alias("status"),
            "rows_ingested",
            "rows_rejected",
            *[when(status == "published", col(name)).alias(name) for name in metrics],
        )
    )

    live_batch = _get_latest_row(
        outcomes.filter(col("status") == "published"), "batch_id"
    )
    if live_batch:
        staged = staging.filter(col("batch_id") == live_batch.batch_id)
        Refresh(warehouse, live_batch.batch_id, lookups, settings).publish(
            staged, live_batch.fact_rows
        )
    return outcomes.withColumn("is_live", _matches_row_key(live_batch, "batch_id"))


def process_refresh_requests(
    warehouse: Warehouse, requests: DataFrame, delivery: Delivery, lookups: Lookups
) -> DataFrame:
    """Return each request's outcome, leaving raw, rejects, fact and marts as if the requests had run in order.

    A request has a ``run_id``, ``triggered_at``, the ``extract`` it references (null if the file does not
    exist), and a nullable ``fare_tolerance`` and ``reject_rate_threshold``. Each file is validated once,
    regardless of how many requests reference it.
    """
    # Use a hash as a surrogate batch ID per file so it fits the column width regardless of file name length.
    surrogate_batch_id = sha2(col("extract").cast("string"), 224)
    requests = requests.withColumns(
        {
            "fare_tolerance": coalesce(
                "fare_tolerance", lit(DEFAULT_SETTINGS.fare_tolerance)
            ),
            "reject_rate_threshold": coalesce(
                "reject_rate_threshold", lit(DEFAULT_SETTINGS.reject_rate_threshold)
            ),
            "batch_id": surrogate_batch_id,
        }
    )
    requested_extracts = broadcast_if_small(
        requests.select("extract", "batch_id").distinct()
    )
    order_by = ("triggered_at", "run_id")

    with temporary_folder(warehouse.spark) as scratch_dir:
        landed = materialize(
            delivery.records().join(requested_extracts, "extract"), scratch_dir
        )
        requests_with_headers = requests.join(delivery.headers, "extract", "left")
        outcomes = materialize(
            _request_outcomes(requests_with_headers, landed, lookups, scratch_dir)
        )
        last_published = _get_latest_row(
            outcomes.filter(col("status") == "published"), *order_by
        )
        last_landed = _get_latest_row(
            outcomes.filter(~col("status").isin(*_NOT_LANDED_STATUSES)), *order_by
        )

        def run_refresh(request: Row) -> Summary:
            settings = Settings(request.reject_rate_threshold, request.fare_tolerance)
            records = landed.filter(col("batch_id") == request.batch_id)
            return Refresh(warehouse, request.run_id, lookups, settings).from_records(
                records
            )

        if last_published:
            run_refresh(last_published)
        if last_landed != last_published:
            attempt(lambda: run_refresh(last_landed))
    count_columns = ("rows_ingested", "rows_rejected", "fact_rows", "discrepancy_rows")
    return outcomes.select(
        "run_id",
        "status",
        *count_columns,
        _matches_row_key(last_published, "run_id").alias("is_live"),
    )


def _request_outcomes(
    requests: DataFrame, landed: DataFrame, lookups: Lookups, scratch_dir: str
) -> DataFrame:
    staged = materialize(
        staged_rows(landed, lookups, DEFAULT_SETTINGS, F.abs(fare_gap()).alias("gap")),
        scratch_dir,
    )
    tolerances = requests.groupBy("batch_id").agg(
        collect_set("fare_tolerance").alias("tolerances")
    )
    exceeded_tolerances = F.filter(
        "tolerances", lambda tolerance: col("gap") > tolerance
    )
    discrepancy_counts = (
        join_summary(staged, tolerances, ["batch_id"])
        .select("batch_id", explode(exceeded_tolerances).alias("fare_tolerance"))
        .groupBy("batch_id", "fare_tolerance")
        .agg(count("*").alias("flagged"))
    )
    request_metrics = (
        requests.join(
            landed.groupBy("batch_id").agg(count("*").alias("landed")),
            "batch_id",
            "left",
        )
        .join(
            staged.groupBy("batch_id").agg(count("*").alias("clean")),
            "batch_id",
            "left",
        )
        .join(gates.find_failed_batches(staged), "batch_id", "left")
        .join(discrepancy_counts, ["batch_id", "fare_tolerance"], "left")
        .fillna(0, ["landed", "clean", "flagged"])
    )

    ingested = col("landed")
    rejected = col("landed") - col("clean")
    threshold = col("reject_rate_threshold")
    id_too_long = length("run_id") > TEXT_WIDTHS["batch_id"]
    status = (
        when((col("fare_tolerance") < 0) | ~threshold.between(0, 1), "bad_parameter")
        .when(col("accepted").isNull(), "no_file")
        .when(col("is_unclosed"), "malformed_file")
        .when(~col("accepted"), "bad_header")
        .when(ingested == 0, "empty")
        .when(rejected > ingested * threshold, "blocked")
        .when(
            (rejected == ingested) | col("failures").isNotNull() | id_too_long,
            "failed_checks",
        )
        .otherwise("published")
    )
    was_landed = ~col("status").isin(*_NOT_LANDED_STATUSES)
    was_published = col("status") == "published"
    return request_metrics.withColumn("status", status).withColumns(
        {
            "rows_ingested": when(was_landed, ingested),
            "rows_rejected": when(was_landed, rejected),
            "fact_rows": when(was_published, ingested - rejected),
            "discrepancy_rows": when(was_published, col("flagged")),
        }
    )


def _get_latest_row(df: DataFrame, *order_by: str) -> Row | None:
    return df.orderBy(*[desc(name) for name in order_by]).first()


def _matches_row_key(row: Row | None, key: str) -> Column:
    return col(key) == row[key] if row else lit(False)


def requested_refreshes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process each request in ``refresh_runs`` against the archived delivery it references."""
    files = read_table(spark, data_dir, "extract_files")
    # If a path was delivered more than once, use the latest delivery.
    latest_by_path = files.groupBy(col("file_path").alias("source_csv_path")).agg(
        max_by("file_id", struct("delivered_at", "file_id")).alias("extract")
    )
    requests = read_table(spark, data_dir, "refresh_runs").join(
        latest_by_path, "source_csv_path", "left"
    )
    with temporary_folder(spark) as scratch_dir:
        delivery = read_archived_delivery(
            spark, data_dir, scratch_dir, only=requests.selectExpr("extract AS file_id")
        )
        return process_refresh_requests(
            warehouse or Warehouse.scratch(spark),
            requests,
            delivery,
            read_lookups(spark, data_dir),
        )


def refresh_landed_batches(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the quality gates on every batch in ``raw_fares`` and publish the latest one that passes."""
    return refresh_batches(
        warehouse or Warehouse.scratch(spark), *read_raw_with_lookups(spark, data_dir)
    )


def gate_override_resume(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the batches that pass the default gate, then retry the blocked ones with the relaxed threshold."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    publish_rejects(warehouse, raw, lookups)
    stage_passing_batches(warehouse, raw, lookups, DEFAULT_SETTINGS)
    decisions = stage_passing_batches(
        warehouse, raw, lookups, RELAXED_SETTINGS, resume=True
    )

    is_first_attempt = col("attempt_no") == 1
    outcome = (
        when(is_first_attempt, "passed")
        .when(col("passed"), "released")
        .otherwise("blocked")
    )
    staged_counts = (
        warehouse.read("staging")
        .groupBy("batch_id")
        .agg(
            count("*").alias("rows_staged"),
            count_if("has_fare_discrepancy").alias("discrepancy_rows"),
        )
    )
    return (
        decisions.filter(col("passed") | ~is_first_attempt)
        .select("batch_id", outcome.alias("outcome"), "rows_ingested", "rows_rejected")
        .join(staged_counts, "batch_id", "left")
        .fillna(0)
    )
