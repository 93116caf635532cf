"""Reference DuckDB SQL for the expected output of the jobs in ``staging``."""

from faremart.plans.shared_sql import (
    LOOKUP_CTES,
    strip,
    string_list_literal,
    validation_ctes,
)
from faremart.schemas import FACT_SCHEMA

BUILD_STAGING = f"WITH {validation_ctes()} SELECT * EXCLUDE (gap) FROM staging"

STORAGE_CONSTRAINTS = f"WITH {validation_ctes()} FROM findings"


def _column_check_sql(column: str, measure: str, condition: str) -> str:
    observed = (
        f"count(*) - count({column})" if measure == "nulls" else f"{measure}({column})"
    )
    return f"""
    SELECT batch_id, '{column}' AS column_name, '{measure}' AS measure, ({observed})::DECIMAL(18, 4) AS observed,
           coalesce({observed} {condition}, false) AS passed
    FROM counted GROUP BY batch_id"""


COLUMN_CHECKS = f"""
WITH {LOOKUP_CTES},
counted AS (
    SELECT *, number AS stopover_count
    FROM fare_history LEFT JOIN allowed ON field = 'stopovers' AND label = lower({strip("stopovers")}))
{_column_check_sql("base_fare_bdt", "min", ">= 0")}
UNION ALL {_column_check_sql("base_fare_bdt", "nulls", "= 0")}
UNION ALL {_column_check_sql("tax_surcharge_bdt", "min", ">= 0")}
UNION ALL {_column_check_sql("total_fare_reported_bdt", "min", "> 0")}
UNION ALL {_column_check_sql("days_before_departure", "min", ">= 0")}
UNION ALL {_column_check_sql("duration_hrs", "min", "> 0")}
UNION ALL {_column_check_sql("stopover_count", "min", ">= 0")}
UNION ALL {_column_check_sql("stopover_count", "max", "<= 2")}"""

SCHEMA_DRIFT_GUARD = f"""
SELECT site_name, live = declared AS passed,
       [name FOR name IN declared IF NOT list_contains(live, name)] AS missing_columns,
       [name FOR name IN live IF NOT list_contains(declared, name)] AS extra_columns,
       live <> declared AND list_has_all(live, declared) AND list_has_all(declared, live) AS order_differs
FROM (SELECT site_name, list(column_name ORDER BY ordinal_position) AS live, {string_list_literal(FACT_SCHEMA)} AS declared
      FROM live_columns GROUP BY site_name)"""

FARE_ARITHMETIC_AUDIT = f"""
WITH {validation_ctes()}
SELECT batch_id, count(*) AS rows_checked,
       count(*) FILTER (total_fare_computed_bdt <> base_fare_bdt + tax_surcharge_bdt) AS broken_rows,
       count(*) FILTER (has_fare_discrepancy) AS flagged_rows,
       coalesce(sum(fare_variance_bdt) FILTER (has_fare_discrepancy), 0)::DECIMAL(18, 2) AS flagged_variance_bdt,
       count(*) FILTER (NOT has_fare_discrepancy AND fare_variance_bdt <> 0) AS rounding_rows,
       coalesce(sum(fare_variance_bdt) FILTER (NOT has_fare_discrepancy), 0)::DECIMAL(18, 2) AS rounding_variance_bdt
FROM staging WHERE fare_variance_bdt IS NOT NULL GROUP BY batch_id"""

FARE_TOLERANCE_SWEEP = f"""
WITH {validation_ctes()}
SELECT fare_tolerance, (SELECT count(gap) FROM staging) AS rows_checked,
       (SELECT count(*) FROM staging WHERE gap > fare_tolerance) AS flagged_rows,
       (SELECT count(DISTINCT airline) FROM staging WHERE gap > fare_tolerance) AS airlines_flagged
FROM (SELECT unnest([0, 0.01, 0.1, 1, 10, 100, 1000])::DECIMAL(9, 4) AS fare_tolerance)"""
