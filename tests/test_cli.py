import json

import pytest

from faremart import schemas
from faremart.cli import main
from tests.builders import (
    AIRPORTS,
    ALLOWED_VALUES,
    csv_line,
    distinct_raw_rows,
    fare,
    raw_row,
    write_csv,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args):
        exit_code = main(["--warehouse", str(tmp_path / "warehouse"), *args])
        captured = capsys.readouterr()
        return exit_code, captured.out, captured.err

    return run_cli


@pytest.fixture
def seed(run, tmp_path):
    def seed_lookups(airports):
        files = {
            "airports": [schemas.AIRPORTS_SCHEMA, *airports],
            "allowed": [schemas.ALLOWED_VALUES_SCHEMA, *ALLOWED_VALUES],
        }
        for name, rows in files.items():
            (tmp_path / f"{name}.csv").write_text("\n".join(map(csv_line, rows)))
        return run(
            "seed",
            "--airports",
            f"{tmp_path}/airports.csv",
            "--allowed-values",
            f"{tmp_path}/allowed.csv",
        )

    return seed_lookups


def test_seed_refresh_override_and_query(run, seed, tmp_path):
    fares_path = write_csv(
        tmp_path / "fares.csv", [*distinct_raw_rows(3), raw_row(source_code="XYZ")]
    )
    assert seed(AIRPORTS)[0] == 0

    exit_code, _, stderr = run("refresh", fares_path, "--run-id", "monday")
    assert exit_code == 1
    assert "blocked: 1 of 4 rows rejected" in stderr

    exit_code, stdout, _ = run(
        "refresh",
        fares_path,
        "--run-id",
        "monday",
        "--resume",
        "--reject-rate-threshold",
        "0.25",
    )
    assert (exit_code, json.loads(stdout)["fact_rows"]) == (0, 3)
    assert (
        "monday/3"
        in run("sql", "SELECT batch_id || '/' || count(*) FROM fact GROUP BY batch_id")[
            1
        ]
    )
    assert "kpi_popular_routes" in run("status")[1]


def test_adding_missing_airport_unblocks_run(run, seed, tmp_path):
    fares_path = write_csv(
        tmp_path / "fares.csv", [raw_row(), raw_row(source_code="XYZ")]
    )
    seed(AIRPORTS)
    assert run("refresh", fares_path, "--run-id", "monday")[0] == 1
    seed([*AIRPORTS, ("XYZ", "XYZ Field", "1", "1")])
    exit_code, stdout, _ = run("refresh", fares_path, "--run-id", "monday", "--resume")
    assert exit_code == 0
    assert json.loads(stdout)["fact_rows"] == 2


@pytest.mark.parametrize(
    "airports",
    [[], [*AIRPORTS, (" aaa", "Again", "1", "1")], [("AAA", "Field", "yes", "1")]],
)
def test_seed_publishes_neither_lookup_if_one_is_invalid(run, seed, airports):
    assert seed(airports)[0] == 1
    assert run("status")[1] == ""


def test_failures_report_error_codes(run, tmp_path):
    missing_path = f"{tmp_path}/absent.csv"
    assert run("seed", "--airports", missing_path, "--allowed-values", missing_path)[
        2
    ].startswith("no_file")
    assert run("refresh", "fares.csv", "--run-id", "early")[2].startswith("no_table")


def test_settings_from_file_are_validated_first(run, tmp_path):
    (tmp_path / "settings").write_text("--fare-tolerance=-1\n")
    assert run("refresh", "fares.csv", "--run-id", "early", f"@{tmp_path}/settings")[
        2
    ].startswith("bad_parameter")


def test_run_writes_listed_job_output_to_warehouse(spark, run, sample_dir, tmp_path):
    assert "kpi_fare_by_airline" in run("jobs")[1]
    assert (
        run("run", "kpi_fare_by_airline", sample_dir, "--output", f"{tmp_path}/result")[
            0
        ]
        == 0
    )
    airline_count = spark.read.parquet(f"{tmp_path}/result").count()
    assert (
        f"|{airline_count} "
        in run("sql", "SELECT count(*) FROM kpi_fare_by_airline")[1]
    )
    assert run("run", "no_such_job", sample_dir)[2].startswith("bad_parameter")


def test_promote_publishes_latest_valid_watched_file(run, seed, tmp_path):
    seed(AIRPORTS)
    inbox = tmp_path / "inbox"
    for name, airline in [("z" * 100, "Older Air"), ("m", "Newer Air"), ("a", "")]:
        write_csv(inbox / f"{name}.csv", [raw_row(airline=airline)])
        assert run("watch", str(inbox))[0] == 0
    stdout = run("promote")[1]
    assert (stdout.count("published"), stdout.count("blocked")) == (2, 1)
    assert "Newer Air" in run("sql", "SELECT airline FROM fact")[1]


def test_layers_can_be_declared_and_exposed_in_the_catalog(spark, run, seed, tmp_path):
    seed(AIRPORTS)
    assert (
        run("declare", "own_loads", f"{tmp_path}/own")[0]
        == run("expose", "published")[0]
        == 0
    )
    assert (
        spark.table("own_loads.airports").count(),
        spark.table("published.airports").count(),
    ) == (0, 4)


def test_migrate_rollback_and_retire_after_schema_drift(
    run, seed, warehouse, table, tmp_path
):
    seed(AIRPORTS)
    warehouse.publish("fact", table("fare_history", [fare()]))
    rollback_args = (
        "rollback",
        write_tables(tmp_path, fare_history=[fare()]),
        "--run-id",
        "b1",
    )
    assert "schema_drift" in run(*rollback_args)[2]
    assert run("migrate")[0] == 0
    assert json.loads(run(*rollback_args)[1])["mart_rows"]["kpi_popular_routes"] == 1
    assert [run("retire", "fact")[0] for _ in range(2)] == [0, 1]
