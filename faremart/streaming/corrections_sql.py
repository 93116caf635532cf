"""DuckDB SQL for the expected output of the ``corrections`` job after all corrections are processed."""

from faremart.plans.shared_sql import CORRECTION_CTES
from faremart.schemas import AMOUNT_COLUMNS

STREAM_FARE_CORRECTIONS = f"""
WITH {CORRECTION_CTES}
SELECT batch_id, raw_row_num, corrections, is_deleted,
       {", ".join(f"CASE WHEN NOT is_deleted THEN {amount} END AS {amount}" for amount in AMOUNT_COLUMNS)}
FROM amended WHERE corrections > 0"""
