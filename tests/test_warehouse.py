from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, concat, lit

from faremart.errors import ConcurrentWriteError, MissingTable, SchemaDriftError
from faremart.plans.layers import adhoc_sql, ordered_export
from faremart.plans.rejects import rejected_rows_export
from faremart.sources.catalog import DECLARED_TABLES, declare, expose
from faremart.sources.scratch import materialize
from faremart.sources.tables import INPUT_TABLES
from faremart.sources.warehouse import Warehouse
from tests.builders import HEADERS, csv_line


def ids(df):
    return sorted(row.id for row in df.collect())


def test_reader_keeps_snapshot_after_table_is_replaced(spark, warehouse):
    original_df = warehouse.publish("numbers", spark.range(2))
    warehouse.publish("numbers", spark.range(5, 7))
    assert ids(original_df) == [0, 1]
    assert ids(Warehouse(spark, warehouse.root.location).read("numbers")) == [5, 6]
    assert len(warehouse.unused_folders()) == 1


def test_failed_release_rolls_back_without_orphan_files(spark, warehouse):
    warehouse.publish("first", spark.range(2))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException), warehouse.release() as release:
        release.replace("first", spark.range(9))
        assert ids(warehouse.read("first")) == [0, 1]
        release.replace("second", failing_df)
    assert ids(warehouse.read("first")) == [0, 1]
    with pytest.raises(MissingTable):
        warehouse.read("second")
    warehouse.publish("second", spark.range(1))
    assert warehouse.unused_folders() == []


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.release() as release:
        release.replace("numbers", spark.range(9))
        Warehouse(spark, warehouse.root.location).publish("numbers", spark.range(1))
    assert ids(warehouse.read("numbers")) == [0]
    assert warehouse.unused_folders() == []


def test_schema_drift_is_rejected_until_table_is_retired(spark, warehouse):
    warehouse.publish("numbers", spark.range(2))
    with pytest.raises(SchemaDriftError, match="retire numbers"):
        warehouse.publish("numbers", spark.range(2).toDF("other"))
    with pytest.raises(SchemaDriftError), warehouse.release() as release:
        release.append("numbers", spark.range(2).selectExpr("string(id) AS id"))
    with warehouse.release() as release:
        release.retire("numbers")
    assert warehouse.publish("numbers", spark.range(2).toDF("other")).columns == [
        "other"
    ]


def test_partitions_are_replaced_dropped_and_read_by_name(spark, warehouse):
    partition_expr = concat(lit("a/b="), (col("id") % 3).cast("string"))
    with warehouse.release() as release:
        assert release.replace("numbers", spark.range(6), partition_expr) == 6
    untouched_files = warehouse.read("numbers", ["a/b=0"]).inputFiles()
    with warehouse.release() as release:
        release.replace_parts(
            "numbers", spark.range(10, 11), partition_expr, ["a/b=1", "a/b=2"]
        )
    assert ids(warehouse.read("numbers")) == [0, 3, 10]
    assert warehouse.read("numbers", ["a/b=0"]).inputFiles() == untouched_files
    assert ids(warehouse.read("numbers", ["a/b=2"])) == []


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [scratch_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(scratch_file).path.startswith(urlparse(checkpoint_dir).path)


def test_declare_creates_typed_tables_and_preserves_existing_tables(spark, tmp_path):
    spark.sql(f"CREATE NAMESPACE declared LOCATION '{tmp_path}'")
    spark.range(3).write.saveAsTable("declared.fact")
    declare(spark, "declared", str(tmp_path))
    assert ids(spark.table("declared.fact")) == [0, 1, 2]
    assert spark.table("declared.staging").dtypes == list(
        DECLARED_TABLES["staging"].items()
    )


def test_expose_refreshes_catalog_view_to_latest_version(spark, warehouse):
    warehouse.publish("numbers", spark.range(2))
    expose(warehouse, "exposed")
    with warehouse.release() as release:
        release.replace("numbers", spark.range(5, 8), col("id") % 2)
    assert ids(spark.table("exposed.numbers")) == [0, 1]
    expose(warehouse, "exposed")
    assert sorted(spark.table("exposed.numbers").collect()) == [(5,), (6,), (7,)]
    with warehouse.release() as release:
        release.replace("numbers", spark.range(0), col("id") % 2)
    expose(warehouse, "exposed")
    assert ids(spark.table("exposed.numbers").select("id")) == []


def test_adhoc_sql_can_query_lookups_and_marts(spark, sample_dir):
    statement = """SELECT (SELECT sum(bookings) FROM kpi_popular_routes) = (SELECT count(*) FROM fact),
                          (SELECT count(*) > 0 FROM airports), (SELECT count(*) > 0 FROM allowed_values)"""
    assert adhoc_sql(spark, sample_dir, statement).first() == (True, True, True)


def test_ordered_export_is_globally_sorted_across_files(
    spark, sample_dir, warehouse, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ordered_export(spark, sample_dir, warehouse)
    positions = (
        ordered_export(spark, sample_dir, warehouse)
        .orderBy("export_position")
        .collect()
    )
    files = sorted(
        Path(urlparse(warehouse.location("ordered_fares")).path).glob("*.parquet")
    )
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    keys = [(row["batch_id"], row["raw_row_num"]) for row in rows]
    assert len(files) > 1
    assert list(rows[0]) == list(INPUT_TABLES["fare_history"])
    assert (
        keys
        == sorted(set(keys))
        == [(row.batch_id, row.raw_row_num) for row in positions]
    )


def test_rejected_rows_export_keeps_source_headers_and_partitions_by_batch(
    spark, sample_dir, warehouse
):
    batch_ids = {
        row.batch_id
        for row in rejected_rows_export(spark, sample_dir, warehouse).collect()
    }
    files = list(
        Path(urlparse(warehouse.location("returned_rows")).path).glob("*/*.csv")
    )
    assert {file.parent.name for file in files} == {
        f"batch_id={batch_id}" for batch_id in batch_ids
    }
    assert {file.read_text().partition("\n")[0] for file in files} == {
        csv_line([*HEADERS, "Row Number", "Reasons"], quoting=1)
    }
