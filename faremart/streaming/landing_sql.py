"""DuckDB SQL for the expected output of the ``landing`` job after all files are processed."""

from faremart.plans.shared_sql import LANDING_CTES, blank
from faremart.schemas import FIELDS

STREAM_LAND_EXTRACTS = f"""
WITH {LANDING_CTES}
SELECT file_id, file_id NOT IN (SELECT file_id FROM header_problems) AS accepted, count(raw_row_num) AS rows_landed,
       count(raw_row_num) FILTER ({" OR ".join(map(blank, FIELDS))}) AS incomplete_rows,
       count(DISTINCT airline) AS airlines
FROM extract_files LEFT JOIN landed USING (file_id) GROUP BY file_id"""
