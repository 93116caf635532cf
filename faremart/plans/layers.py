"""External access to the data layers: catalog tables, ad hoc SQL and an ordered export."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, posexplode

from faremart.operators.marts import build_all_marts, stored_fares_to_cells
from faremart.operators.quarantine import reject_records
from faremart.operators.staging import staged_rows
from faremart.schemas import FARE_COLUMN, ROW_KEY
from faremart.sources.catalog import DECLARED_TABLES, declare, qualified_name, run_sql
from faremart.sources.exports import read_ordered, write_ordered
from faremart.sources.lookups import read_raw_with_lookups
from faremart.sources.scratch import create_scratch_folder
from faremart.sources.tables import read_table
from faremart.sources.warehouse import Warehouse

ROWS_PER_RUN = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, batch_id, count(*) AS row_count FROM {layer} GROUP BY batch_id"
    for layer in ("raw", "rejects", "staging", "fact")
)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = ROWS_PER_RUN
) -> DataFrame:
    """Run SQL against the layers, lookups and marts of ``data_dir``. Only referenced tables are computed."""
    raw, lookups = read_raw_with_lookups(spark, data_dir)
    fact = read_table(spark, data_dir, "fare_history")
    tables = {
        "raw": raw,
        "rejects": reject_records(raw, lookups),
        "staging": staged_rows(raw, lookups),
        "fact": fact,
        **lookups.as_tables(),
        **build_all_marts(stored_fares_to_cells(fact)),
    }
    return run_sql(spark, statement, tables)


def declare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog tables in a new namespace and return their columns and row counts.

    The tables are declared again after the raw table is loaded, to exercise idempotency.
    """
    namespace = f"faremart_{uuid.uuid4().hex}"
    location = create_scratch_folder(spark)
    declare(spark, namespace, location)
    read_table(spark, data_dir, "raw_fares").write.insertInto(
        qualified_name(namespace, "raw")
    )
    declare(spark, namespace, location)

    def describe_table(name: str) -> DataFrame:
        table = spark.table(qualified_name(namespace, name))
        return table.agg(count("*").alias("row_count")).select(
            lit(name).alias("table_name"), posexplode(lit(table.columns)), "row_count"
        )

    return reduce(DataFrame.union, map(describe_table, DECLARED_TABLES)).select(
        "table_name",
        (col("pos") + 1).alias("ordinal_position"),
        col("col").alias("column_name"),
        "row_count",
    )


def ordered_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export ``fare_history`` in source order, then read it back and return each row's position in the export."""
    warehouse = warehouse or Warehouse.scratch(spark)
    with warehouse.release() as release:
        write_ordered(
            read_table(spark, data_dir, "fare_history"),
            ROW_KEY,
            release.export_folder("ordered_fares"),
        )
    exported = read_ordered(spark, warehouse.location("ordered_fares"))
    return exported.select("export_position", *ROW_KEY, "airline", FARE_COLUMN)
