"""DuckDB reference queries defining the expected output of the ``refresh`` jobs."""

from faremart.operators.marts import MART_NAMES
from faremart.plans.shared_sql import REFRESH_CTES

FULL_REFRESH = f"WITH {REFRESH_CTES} FROM overview"

BLOCKED_REFRESH = f"""
WITH {REFRESH_CTES},
sizes AS (
    SELECT 'raw' AS table_name, count(*) AS row_count FROM one_batch
    {" ".join(f"UNION ALL SELECT '{name}', count(*) FROM {name}" for name in ("rejects", "fact", *MART_NAMES))})
SELECT table_name,
       CASE WHEN row_count = 0 THEN NULL
            WHEN table_name IN ('raw', 'rejects') THEN 'strict'
            WHEN (SELECT rows_rejected <= 0.05 * rows_ingested FROM batches) THEN 'strict'
            ELSE 'relaxed' END AS batch_id,
       row_count
FROM sizes"""
