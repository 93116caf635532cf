"""Helpers for comparing results as multisets, ignoring row order."""

import duckdb
import pytest

from faremart.sources.tables import INPUT_TABLES


def run_sql(data_dir, query):
    """Run a DuckDB query against a data directory and return the column names and rows."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    relation = connection.sql(query)
    return list(relation.columns), relation.fetchall()


def to_sorted_tuples(rows):
    """Return rows as tuples sorted by their non-float values, so rounding errors cannot affect the order."""
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_matches_sql(result_df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert result_df.columns == columns
    expected = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-12)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in to_sorted_tuples(rows)
    ]
    assert to_sorted_tuples(result_df.collect()) == expected
