"""DuckDB SQL for the expected output of the ``monitoring`` jobs after all rows are processed."""

from faremart.streaming.validation_sql import STREAM_QUARANTINE

STREAM_REJECT_RATE = f"""
SELECT *, rows_rejected / rows_ingested AS reject_rate, rows_rejected > 0.05 * rows_ingested AS alert
FROM (SELECT batch_id, date_trunc('hour', ingested_at) AS window_start, count(*) AS rows_ingested,
             count(*) FILTER (sink = 'rejects') AS rows_rejected
      FROM raw_fares JOIN ({STREAM_QUARANTINE}) USING (batch_id, raw_row_num) GROUP BY ALL)"""

STREAM_LOAD_BURSTS = """
WITH gaps AS (
    SELECT *, ingested_at > lag(ingested_at) OVER (PARTITION BY batch_id ORDER BY ingested_at) + INTERVAL 30 MINUTE
                  AS after_pause
    FROM raw_fares)
SELECT batch_id, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(*) AS rows_ingested, min(raw_row_num) AS first_row_num, max(raw_row_num) AS last_row_num
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY batch_id ORDER BY ingested_at) AS burst FROM gaps)
GROUP BY batch_id, burst"""
