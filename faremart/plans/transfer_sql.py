"""Reference DuckDB SQL for the expected output of the jobs in ``transfer``."""

from faremart.schemas import AMOUNT_COLUMNS

_CONTROL_TOTALS = f"""
count(*) AS fact_rows, {", ".join(f"sum({amount})::DECIMAL(18, 2) AS {amount}" for amount in AMOUNT_COLUMNS)},
min(departure_at) AS first_departure_at, max(departure_at) AS last_departure_at"""

FACT_TRANSFER = (
    f"SELECT batch_id, {_CONTROL_TOTALS} FROM fare_history GROUP BY batch_id"
)

DATABASE_TRANSFER = (
    f"SELECT airline, {_CONTROL_TOTALS} FROM fare_history GROUP BY airline"
)
