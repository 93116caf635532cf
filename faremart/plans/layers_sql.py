"""DuckDB reference queries defining the expected output of the ``layers`` jobs."""

from faremart.plans.shared_sql import FARE, string_list_literal, validation_ctes
from faremart.sources.catalog import DECLARED_TABLES

ADHOC_SQL = f"""
WITH {validation_ctes()}
SELECT 'raw' AS layer, batch_id, count(*) AS row_count FROM raw_fares GROUP BY ALL
UNION ALL SELECT 'rejects', batch_id, count(*) FROM rejects GROUP BY ALL
UNION ALL SELECT 'staging', batch_id, count(*) FROM staging GROUP BY ALL
UNION ALL SELECT 'fact', batch_id, count(*) FROM fare_history GROUP BY ALL"""

DECLARE_TABLES = f"""
SELECT table_name, generate_subscripts(names, 1)::INTEGER AS ordinal_position, unnest(names) AS column_name,
       CASE table_name WHEN 'raw' THEN (SELECT count(*) FROM raw_fares) ELSE 0 END AS row_count
FROM (VALUES {", ".join(f"('{name}', {string_list_literal(columns)})" for name, columns in DECLARED_TABLES.items())})
     declared (table_name, names)"""

ORDERED_EXPORT = f"""
SELECT row_number() OVER (ORDER BY batch_id, raw_row_num) AS export_position, batch_id, raw_row_num, airline, {FARE}
FROM fare_history"""
