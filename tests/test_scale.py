"""Scalability tests: efficient query plans, skew handling, and fallback when a table is too large to broadcast."""

import random
import re
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence, spark_partition_id

from faremart.operators import connections, duplicates, graphs, joins
from faremart.operators.quarantine import build_violation_records, reject_records, tally
from faremart.operators.rules import row_rules
from faremart.operators.staging import staged_rows
from faremart.plans import (
    audits,
    marts,
    network,
    network_sql,
    pricing,
    rejects,
)
from faremart.schemas import AMOUNT_COLUMNS, ROW_KEY
from faremart.sources import scratch
from faremart.sources.extracts import Delivery
from faremart.sources.files import Folder
from faremart.sources.lookups import read_raw_with_lookups
from faremart.sources.tables import read_table
from faremart.streaming import corrections
from faremart.streaming.duplicates import deduplicate_within_batches, with_content_hash
from faremart.streaming.validation import mart_inputs
from tests.builders import fare, raw_row, write_csv, write_tables
from tests.comparing import assert_matches_sql

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000

DUPLICATE_COUNT = 40_000


@pytest.fixture
def plan(capsys, configure):
    def explain_plan(df, mode="simple"):
        configure("spark.sql.adaptive.enabled", False)
        configure("spark.sql.maxMetadataStringLength", 1000)
        df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain_plan


@pytest.fixture(scope="module")
def landed(spark, sample_dir):
    return read_raw_with_lookups(spark, sample_dir)


@pytest.fixture(scope="module")
def stuck_feed(table):
    """Return DUPLICATE_COUNT copies of one raw row, each with its own row number."""
    row_numbers = explode(sequence(lit(1).cast("long"), lit(DUPLICATE_COUNT)))
    return table("raw_fares", [raw_row()]).withColumn("raw_row_num", row_numbers)


def test_row_rules_use_single_scan_without_shuffle(plan, landed):
    raw_df, lookups = landed
    plan_text = plan(build_violation_records(raw_df, row_rules(), lookups))
    assert plan_text.count("raw_fares.parquet") == 1
    assert "hashpartitioning" not in plan_text
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        rejects.reject_duplicates,
        audits.resent_rows,
        lambda *args: rejects.reject_duplicates(*args).select("raw_row_num"),
    ],
    ids=["copies", "resent rows", "only the keys of copies"],
)
def test_duplicate_detection_uses_single_scan(spark, sample_dir, plan, job):
    assert plan(job(spark, sample_dir)).count("raw_fares.parquet") == 1


def test_only_duplicated_rows_are_sorted(plan, landed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    raw_df, _ = landed
    plan_text = plan(
        duplicates.build_duplicate_rejects(raw_df).select(
            "raw_row_num", "reason_detail"
        )
    )
    assert (
        re.findall(r"Sort \[.*?(Exchange|ShuffledHashJoin)", plan_text, re.DOTALL)
        == ["ShuffledHashJoin"] * 2
    )
    assert plan_text.count("ReusedExchange") == 2


def test_corrections_upsert_looks_up_each_fare_once(
    spark, sample_dir, warehouse, tmp_path, plan, monkeypatch
):
    fares_df = read_table(spark, sample_dir, "fare_history").select(
        *ROW_KEY, *AMOUNT_COLUMNS
    )
    updates_df = read_table(spark, sample_dir, "fare_corrections").filter(
        "change_type = 'update'"
    )
    matched_df = scratch.materialize(
        updates_df.dropna().join(fares_df, list(ROW_KEY), "left_semi")
    )
    scans = []
    original_writer = type(fares_df).write.fget

    def counting_writer(df):
        scans.append(any("fare_history" in path for path in df.inputFiles()))
        return original_writer(df)

    def count_writes_scanning_fares(micro_batch):
        scans.clear()
        with warehouse.release() as release:
            corrections._upsert(
                release, micro_batch, fares_df, str(tmp_path / "scratch")
            )
        return sum(scans)

    lookup_plan = plan(
        corrections._lookup_fares(
            fares_df, matched_df.select(*ROW_KEY), str(tmp_path / "scratch")
        )
    )
    assert (
        lookup_plan.count("fare_history.parquet") == 1
        and "GreaterThanOrEqual(raw_row_num" in lookup_plan
    )
    monkeypatch.setattr(type(fares_df), "write", property(counting_writer))
    assert count_writes_scanning_fares(matched_df) == 1
    assert (
        count_writes_scanning_fares(
            matched_df.withColumn("correction_id", -col("correction_id"))
        )
        == 0
    )


def test_page_rank_cleans_up_intermediate_iterations(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        scratch, "_shared_root", lambda session: Folder(session, str(tmp_path))
    )
    edges_df = spark.range(12).selectExpr("id AS src", "id + 1 AS dst", "1 AS weight")
    assert graphs.page_rank(edges_df).count() == 13
    edges_and_last_iteration = list(tmp_path.rglob("_SUCCESS"))
    assert len(edges_and_last_iteration) == 2


def test_staging_deduplicates_without_shuffling_raw_rows(plan, landed):
    plan_text = plan(staged_rows(*landed))
    assert (
        plan_text.count("raw_fares.parquet"),
        plan_text.count("Exchange hashpartitioning"),
    ) == (1, 0)


@pytest.mark.parametrize(
    "job", [audits.approx_column_cardinality, audits.approx_frequent_values]
)
def test_sketches_are_merged_in_two_levels(spark, sample_dir, plan, job):
    plan_text = plan(job(spark, sample_dir))
    assert (
        plan_text.count("Exchange hashpartitioning") == 2
        and "SinglePartition" not in plan_text
    )


@pytest.mark.parametrize(
    "validate",
    [reject_records, staged_rows, partial(tally, by=["batch_id"]), mart_inputs],
)
def test_validation_codegen_stays_below_jit_limit(plan, landed, validate):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(validate(*landed), "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT


def test_report_prunes_unused_columns(spark, sample_dir, plan):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>", plan(marts.top_routes(spark, sample_dir))
    )
    assert not {"base_fare_bdt", "departure_at", "seasonality", "batch_id"} & set(
        re.findall(r"(\w+):", read_schema)
    )


def test_fare_filter_is_pushed_down_to_scan(spark, sample_dir, plan):
    assert "GreaterThan(total_fare_reported_bdt,0.00)" in plan(
        pricing.lead_time_curve(spark, sample_dir)
    )


def test_audit_sample_applies_group_limit_before_shuffle(spark, sample_dir, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan(rejects.reject_audit_sample(spark, sample_dir)),
    )


def test_landing_shuffles_only_multiline_records(spark, tmp_path, plan):
    plan_text = plan(
        Delivery.read(spark, write_csv(tmp_path / "fares.csv", [raw_row()])).records()
    )
    assert (
        plan_text.count("Exchange hashpartitioning")
        == plan_text.count("partial_collect_list")
        == 1
    )
    assert len(re.findall(r"PartitionFilters: \[[^\]]*, is_plain", plan_text)) == 1


def test_duplicate_numbering_spreads_hot_key_across_partitions(stuck_feed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rejects_df = duplicates.build_duplicate_rejects(stuck_feed)
    partition_counts = (
        rejects_df.groupBy(spark_partition_id())
        .agg(expr("count_if(occurrence = raw_row_num)"))
        .collect()
    )
    assert sum(row_count for _, row_count in partition_counts) == DUPLICATE_COUNT - 1
    assert max(row_count for _, row_count in partition_counts) < DUPLICATE_COUNT / 4


def test_stream_partially_deduplicates_before_shuffle(stuck_feed):
    assert (
        1
        <= deduplicate_within_batches(with_content_hash(stuck_feed), "content").count()
        <= DUPLICATE_COUNT / 1000
    )


def test_connections_match_sql_when_skewed_hub_is_split_into_blocks(
    spark, tmp_path, monkeypatch, configure
):
    rng = random.Random(2)
    noon = datetime(2025, 2, 1, 12)
    rows = []
    for row_num in range(1500):
        source, destination = rng.sample(["HUB", rng.choice("AAAAAAAABBBC")], 2)
        departure, arrival = (
            noon + timedelta(minutes=3 * rng.randrange(160)) for _ in range(2)
        )
        route = {"source_code": source, "destination_code": destination}
        rows.append(
            fare(
                row_num,
                str(rng.randrange(5000)),
                departure_at=departure,
                arrival_at=arrival,
                **route,
            )
        )
    data_dir = write_tables(tmp_path, fare_history=rows)

    monkeypatch.setattr(connections, "MOST_EVENTS_PER_BLOCK", 100)
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_matches_sql(
        network.onward_connections(spark, data_dir),
        data_dir,
        network_sql.ONWARD_CONNECTIONS,
    )


def test_broadcast_decision_uses_uncompressed_size(spark, plan, monkeypatch, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 100_000)
    small_df, large_df = (
        spark.range(100).withColumn("text", lit("x" * length))
        for length in (10, 10_000)
    )
    assert "Broadcast" in plan(joins.join_summary(spark.range(9), small_df, ["id"]))
    assert "Broadcast" not in plan(joins.join_summary(spark.range(9), large_df, ["id"]))
