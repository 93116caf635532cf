"""Register the layers in the Spark catalog as declared tables and as views for SQL queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faremart import schemas
from faremart.sources.warehouse import Warehouse

DECLARED_TABLES = {
    "airports": schemas.AIRPORTS_SCHEMA,
    "allowed_values": schemas.ALLOWED_VALUES_SCHEMA,
    "raw": schemas.RAW_SCHEMA,
    "rejects": schemas.REJECTS_SCHEMA,
    "staging": schemas.FACT_SCHEMA,
    "fact": schemas.FACT_SCHEMA,
}


def qualified_name(namespace: str, *names: str) -> str:
    """Build a qualified catalog identifier with every part backtick-quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in (namespace, *names))


def declare(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace and the six declared tables if they do not exist. Existing ones are never altered."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {qualified_name(namespace)} LOCATION :location",
        {"location": location},
    )
    for name, schema in DECLARED_TABLES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name(namespace, name)} ({schemas.to_ddl(schema)}) USING parquet"
        )


def expose(warehouse: Warehouse, namespace: str) -> None:
    """Create or update a catalog view over each published table for SQL-only clients. Rerun after each release."""
    spark = warehouse.spark
    tables = warehouse.tables()
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {qualified_name(namespace)}")
    for name, table in tables.items():
        if not table.schema:
            continue
        sources = [
            qualified_name("parquet", warehouse.root.path(part_dir))
            for part_dir in table.parts.values()
        ]
        empty_query = f"SELECT inline(CAST(array() AS array<{StructType.fromJson(table.schema).simpleString()}>))"
        query = (
            " UNION ALL ".join(f"SELECT * FROM {source}" for source in sources)
            or empty_query
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {qualified_name(namespace, name)} AS {query}"
        )
        # Use ALTER VIEW because replacing the view would briefly drop it.
        spark.sql(f"ALTER VIEW {qualified_name(namespace, name)} AS {query}")


def run_sql(
    spark: SparkSession, statement: str, layers: Mapping[str, DataFrame]
) -> DataFrame:
    """Register the layers as temporary views and run a SQL statement. The views remain in the session."""
    for name, layer_df in layers.items():
        layer_df.createOrReplaceTempView(name)
    return spark.sql(statement)
