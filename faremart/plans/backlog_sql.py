"""DuckDB reference queries defining the expected output of the jobs in ``backlog``."""

from faremart.plans.shared_sql import FARE, LANDING_CTES, validation_ctes

REQUESTED_REFRESHES = f"""
WITH {LANDING_CTES},
runs AS (
    SELECT run_id, triggered_at, coalesce(fare_tolerance, 0.01) AS tolerance,
           coalesce(reject_rate_threshold, 0.05) AS threshold,
           (SELECT last(file_id ORDER BY delivered_at, file_id) FROM extract_files WHERE file_path = source_csv_path)
               AS file_id
    FROM refresh_runs),
screened AS (
    SELECT *, CASE WHEN tolerance < 0 OR threshold NOT BETWEEN 0 AND 1 THEN 'bad_parameter'
                   WHEN file_id IS NULL THEN 'no_file'
                   WHEN file_id IN (SELECT file_id FROM header_problems) THEN 'bad_header' END AS refusal
    FROM runs),
run_rows AS MATERIALIZED (
    SELECT run_id AS batch_id, tolerance, landed.* FROM screened JOIN landed USING (file_id) WHERE refusal IS NULL),
{validation_ctes("run_rows", "tolerance")},
outcomes AS (
    SELECT *, coalesce(refusal, CASE WHEN rows_ingested IS NULL THEN 'empty'
                                     WHEN rows_rejected > threshold * rows_ingested THEN 'blocked'
                                     WHEN storable AND in_range THEN 'published'
                                     ELSE 'failed_checks' END) AS status
    FROM screened LEFT JOIN batches ON batch_id = run_id)
SELECT run_id, status,
       CASE WHEN refusal IS NULL THEN coalesce(rows_ingested, 0) END AS rows_ingested,
       CASE WHEN refusal IS NULL THEN coalesce(rows_rejected, 0) END AS rows_rejected,
       CASE WHEN status = 'published' THEN (SELECT count(*) FROM staging s WHERE s.batch_id = run_id) END AS fact_rows,
       CASE WHEN status = 'published'
            THEN (SELECT count(*) FROM staging s WHERE s.batch_id = run_id AND has_fare_discrepancy)
       END AS discrepancy_rows,
       status = 'published' AND row_number() OVER (PARTITION BY status ORDER BY triggered_at DESC, run_id DESC) = 1
           AS is_live
FROM outcomes"""

REFRESH_LANDED_BATCHES = f"""
WITH {validation_ctes()},
outcomes AS (
    SELECT batch_id,
           CASE WHEN rows_rejected > 0.05 * rows_ingested THEN 'blocked' WHEN NOT storable THEN 'unstorable'
                WHEN NOT in_range THEN 'failed_checks' ELSE 'published' END AS status,
           rows_ingested, rows_rejected
    FROM batches),
published AS (
    SELECT batch_id, count(*) AS fact_rows, sum({FARE})::DECIMAL(18, 2) AS total_fare_bdt,
           count(DISTINCT airline) AS airlines, count(DISTINCT seasonality) AS seasons,
           count(DISTINCT (source_code, destination_code)) AS routes
    FROM staging JOIN outcomes USING (batch_id) WHERE status = 'published' GROUP BY batch_id)
SELECT *, batch_id IS NOT DISTINCT FROM (SELECT max(batch_id) FROM published) AS is_live
FROM outcomes LEFT JOIN published USING (batch_id)"""

GATE_OVERRIDE_RESUME = f"""
WITH {validation_ctes()},
outcomes AS (
    SELECT *, CASE WHEN rows_rejected <= 0.05 * rows_ingested THEN 'passed'
                   WHEN rows_rejected <= 0.6 * rows_ingested THEN 'released' ELSE 'blocked' END AS outcome
    FROM batches)
SELECT o.batch_id, outcome, rows_ingested, rows_rejected, count(raw_row_num) AS rows_staged,
       count(*) FILTER (has_fare_discrepancy) AS discrepancy_rows
FROM outcomes o LEFT JOIN staging s ON s.batch_id = o.batch_id AND outcome <> 'blocked' GROUP BY ALL"""
