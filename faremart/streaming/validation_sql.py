"""DuckDB SQL for the expected output of the ``validation`` jobs after all rows are processed."""

from faremart.plans.shared_sql import (
    LOOKUP_CTES,
    ROW_RULES,
    rule_violations_sql,
    fare_mart_sql,
    occurrence_numbers_sql,
    validation_ctes,
)

STREAM_QUARANTINE = f"""
WITH {LOOKUP_CTES}
SELECT batch_id, raw_row_num, CASE WHEN count(reason_code) > 0 THEN 'rejects' ELSE 'clean' END AS sink,
       coalesce(string_agg(reason_code, ',' ORDER BY reason_code), '') AS reasons
FROM raw_fares LEFT JOIN ({rule_violations_sql(*ROW_RULES)}) USING (batch_id, raw_row_num) GROUP BY batch_id, raw_row_num"""

STREAM_DEDUPLICATE = f"""
SELECT batch_id, coalesce(airline, '') AS airline, count(*) AS rows_kept
FROM ({occurrence_numbers_sql()}) WHERE occurrence = 1 GROUP BY ALL"""

STREAM_AIRLINE_MART = f"""
WITH {validation_ctes()}, storable AS (FROM staging ANTI JOIN findings USING (batch_id, raw_row_num))
SELECT * EXCLUDE (avg_base_fare_bdt, avg_tax_bdt) FROM ({fare_mart_sql("storable")})"""
