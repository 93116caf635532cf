"""Tests for restarts, late data and micro-batch replay. Final results are compared with SQL elsewhere."""

from datetime import datetime, timedelta
from decimal import Decimal
from importlib import import_module
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from faremart.errors import BadParameter
from faremart.jobs import discover_jobs
from faremart.schemas import FARE_COLUMN, to_ddl
from faremart.sources.tables import INPUT_TABLES
from faremart.sources.warehouse import Warehouse
from faremart.streaming.corrections import apply_corrections
from faremart.streaming.landing import watch_folder
from faremart.streaming.monitoring import stream_load_bursts, track_bursts
from faremart.streaming.runner import Sinks
from faremart.streaming.validation import (
    write_distinct_rows,
    maintain_airline_mart,
    route_rows,
)
from tests.builders import (
    HEADERS,
    to_arrow_table,
    distinct_raw_rows,
    fare,
    raw_row,
    write_csv,
    write_unclosed_quote_files,
)
from tests.comparing import assert_matches_sql, to_sorted_tuples

NOON = datetime(2026, 1, 5, 12)


class Inbox:
    """A streaming source for one input table, backed by a folder of Parquet files."""

    def __init__(self, spark, folder, table_name):
        folder.mkdir()
        self._folder = folder
        self._name = table_name
        self._numbers = count()
        self.stream = spark.readStream.schema(to_ddl(INPUT_TABLES[table_name])).parquet(
            str(folder)
        )

    def deliver(self, *rows):
        pq.write_table(
            to_arrow_table(self._name, rows),
            self._folder / f"{next(self._numbers)}.parquet",
        )


@pytest.fixture
def sinks(warehouse):
    return Sinks(warehouse)


@pytest.fixture
def raw(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox", "raw_fares")


def crash_after_publish(monkeypatch, start_query):
    """Run a query and fail it after it publishes a micro-batch, before Spark commits that batch to the checkpoint."""
    original_commit = Warehouse._commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_commit", commit_then_fail)
        start_query().awaitTermination()


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_rerun_after_crash_or_completion_is_idempotent(
    spark, sample_dir, warehouse, monkeypatch, configure, name
):
    configure("spark.sql.shuffle.partitions", 2)
    job = discover_jobs()[name]
    reference_sql = getattr(import_module(f"{job.__module__}_sql"), name.upper())
    crash_after_publish(monkeypatch, lambda: job(spark, sample_dir, warehouse))
    for _ in range(2):
        assert_matches_sql(
            job(spark, sample_dir, Warehouse(spark, warehouse.root.location)),
            sample_dir,
            reference_sql,
        )


def test_completed_backfill_rejects_different_input(
    spark, sample_dir, awkward_dir, warehouse
):
    stream_load_bursts(spark, sample_dir, warehouse)
    with pytest.raises(BadParameter, match="other files"):
        stream_load_bursts(spark, awkward_dir, warehouse)


def test_watcher_records_files_with_unclosed_quotes_and_continues(sinks, tmp_path):
    write_csv(tmp_path / "inbox" / "sound.csv", [raw_row()])
    write_unclosed_quote_files(tmp_path / "inbox")
    watch_folder(sinks, str(tmp_path / "inbox")).awaitTermination()
    assert sinks.warehouse.read("landed").count() == 1
    assert (
        sinks.warehouse.read("refused_files").select("problem").collect()
        == [("unclosed_quote",)] * 3
    )


def test_files_land_exactly_once_on_micro_batch_replay(sinks, tmp_path, monkeypatch):
    folder = tmp_path / "inbox"
    write_csv(folder / "b.csv", distinct_raw_rows(3))
    write_csv(folder / "refused.csv", distinct_raw_rows(9), HEADERS[1:])
    crash_after_publish(monkeypatch, lambda: watch_folder(sinks, str(folder)))
    write_csv(folder / "a.csv", distinct_raw_rows(2), HEADERS[::-1])
    watch_folder(sinks, str(folder)).awaitTermination()

    landed_df = sinks.warehouse.read("landed").selectExpr(
        "right(extract, 5)", "raw_row_num", "days_before_departure"
    )
    row_numbers = {"a.csv": (1, 2), "b.csv": (1, 2, 3)}
    assert to_sorted_tuples(landed_df.collect()) == [
        (name, n, str(n)) for name in row_numbers for n in row_numbers[name]
    ]
    assert sinks.warehouse.read("refused_files").select(
        "problem", "header_name"
    ).collect() == [("missing", "Airline")]


def test_micro_batch_landing_cleans_up_scratch_files(spark, sinks, tmp_path):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(scratch_dir.iterdir())
    write_csv(tmp_path / "inbox" / "a.csv", distinct_raw_rows(2))
    watch_folder(sinks, str(tmp_path / "inbox")).awaitTermination()
    assert set(scratch_dir.iterdir()) == entries_before


def test_rows_are_routed_exactly_once_on_micro_batch_replay(
    sinks, raw, lookups, monkeypatch
):
    raw.deliver(raw_row(1))
    crash_after_publish(monkeypatch, lambda: route_rows(sinks, raw.stream, lookups))
    assert sinks.warehouse.read("rejected_rows").isEmpty()
    assert sinks.warehouse.unused_folders() == []
    sinks.warehouse.merge_appends("clean")
    raw.deliver(raw_row(2), raw_row(3, total_fare_bdt=" N/A"))
    route_rows(sinks, raw.stream, lookups).awaitTermination()

    snapshot = sinks.warehouse.snapshot()
    assert to_sorted_tuples(snapshot["clean"].select("raw_row_num").collect()) == [
        (1,),
        (2,),
    ]
    assert snapshot["rejected_rows"].select(
        "raw_row_num", "total_fare_bdt"
    ).collect() == [(3, " N/A")]


def test_late_duplicates_are_dropped_after_restart(sinks, raw):
    years_earlier = datetime(2001, 1, 1)
    micro_batches = [
        [raw_row(row_num) for row_num in range(1, 200)],
        [
            raw_row(500, ingested_at=years_earlier),
            raw_row(501, ingested_at=years_earlier, batch_id="b2"),
        ],
    ]
    for rows in micro_batches:
        raw.deliver(*rows)
        write_distinct_rows(sinks, raw.stream).awaitTermination()
    assert sorted(
        row.batch_id for row in sinks.warehouse.read("distinct_rows").collect()
    ) == ["b1", "b2"]


def test_late_row_merges_adjacent_bursts(sinks, raw):
    def ingest_and_read_bursts(*minutes):
        raw.deliver(
            *[
                raw_row(minute, ingested_at=NOON + timedelta(minutes=minute))
                for minute in minutes
            ]
        )
        track_bursts(sinks, raw.stream).awaitTermination()
        return to_sorted_tuples(
            sinks.warehouse.read("load_bursts")
            .select("first_row_num", "last_row_num")
            .collect()
        )

    assert ingest_and_read_bursts(0, 60, 91) == [(0, 0), (60, 60), (91, 91)]
    assert ingest_and_read_bursts(30) == [(0, 60), (91, 91)]


def test_mart_updates_incrementally_and_quarantines_invalid_rows(sinks, raw, lookups):
    def ingest_and_read_mart(*rows):
        raw.deliver(*rows)
        maintain_airline_mart(sinks, raw.stream, lookups).awaitTermination()
        return (
            sinks.warehouse.read("kpi_fare_by_airline")
            .select("bookings", "avg_total_fare_bdt")
            .collect()
        )

    assert ingest_and_read_mart(raw_row(5), raw_row(6, travel_class="Cargo")) == [
        (1, 1150)
    ]
    assert ingest_and_read_mart(
        raw_row(1),
        raw_row(2, total_fare_bdt="1250"),
        raw_row(3, stopovers="Some Stops"),
    ) == [(2, 1200)]
    quarantined_df = sinks.warehouse.read("set_aside").select("raw_row_num", "reasons")
    assert to_sorted_tuples(quarantined_df.collect()) == [
        (3, "stopover_count:no_value"),
        (6, "UNKNOWN_CATEGORY"),
    ]


def test_late_and_duplicate_corrections_apply_once_in_event_time_order(
    spark, table, sinks, tmp_path, monkeypatch
):
    feed = Inbox(spark, tmp_path / "inbox", "fare_corrections")
    fares_df = table("fare_history", [fare(1), fare(1, batch_id="b2")])
    latest_update = (1, "b1", 1, NOON, "update", None, None, Decimal(7))
    feed.deliver(
        latest_update,
        (2, "b2", 1, NOON, "delete", None, None, None),
        (3, "b9", 1, NOON, "update", None, None, None),
    )
    crash_after_publish(
        monkeypatch, lambda: apply_corrections(sinks, feed.stream, fares_df)
    )
    feed.deliver(
        latest_update,
        (
            4,
            "b1",
            1,
            NOON - timedelta(days=400),
            "update",
            Decimal(5),
            None,
            Decimal(6),
        ),
    )
    apply_corrections(sinks, feed.stream, fares_df).awaitTermination()

    corrected_df = sinks.warehouse.read("corrected_fares").select(
        "batch_id", "updates", "deletes", "base_fare_bdt", FARE_COLUMN
    )
    assert to_sorted_tuples(corrected_df.collect()) == [
        ("b1", 2, 0, 5, 7),
        ("b2", 0, 1, 1150, 1150),
    ]
    quarantined_df = sinks.warehouse.read("corrections_set_aside").select(
        "correction_id", "reason"
    )
    assert quarantined_df.collect() == [(3, "no_such_row")]
