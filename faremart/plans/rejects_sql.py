"""Reference DuckDB SQL for the expected output of the jobs in ``rejects``."""

from faremart.plans.shared_sql import (
    FINGERPRINT,
    LOOKUP_CTES,
    rule_violations_sql,
    occurrence_numbers_sql,
    ratio,
    trim,
    validation_ctes,
)
from faremart.schemas import FIELDS

QUARANTINE_ROWS = (
    f"WITH {validation_ctes()} SELECT batch_id, raw_row_num, reason_code FROM rejects"
)

REJECT_MISSING_FIELDS = rule_violations_sql("MISSING_REQUIRED")

REJECT_BAD_FARES = rule_violations_sql("NON_NUMERIC_FARE", "NEGATIVE_FARE")

REJECT_BAD_TIMES = rule_violations_sql("UNPARSEABLE_DATE", "ARRIVAL_BEFORE_DEPARTURE")

REJECT_BAD_MEASURES = rule_violations_sql(
    "NON_NUMERIC_MEASURE", "NEGATIVE_LEAD_TIME", "IMPLAUSIBLE_DURATION"
)

REJECT_BAD_ROUTES = (
    f"WITH {LOOKUP_CTES} {rule_violations_sql('SELF_ROUTE', 'UNKNOWN_AIRPORT')}"
)

REJECT_UNKNOWN_CATEGORIES = (
    f"WITH {LOOKUP_CTES} {rule_violations_sql('UNKNOWN_CATEGORY')}"
)

REJECT_DUPLICATES = f"""
SELECT batch_id, raw_row_num, reason_code, reason_detail, first_row_num, {FINGERPRINT} AS fingerprint
FROM ({occurrence_numbers_sql()}) WHERE occurrence > 1"""

REJECT_RATE_GATE = f"""
WITH {validation_ctes()}
SELECT batch_id, rows_ingested, rows_rejected, count(reason_code) AS reject_records,
       count(DISTINCT reason_code)::INTEGER AS distinct_reasons,
       {ratio("rows_rejected", "rows_ingested", 6)}::DECIMAL(7, 6) AS reject_rate,
       rows_rejected <= 0.05 * rows_ingested AS passed
FROM batches LEFT JOIN rejects USING (batch_id) GROUP BY batch_id, rows_ingested, rows_rejected"""

REJECT_BREAKDOWN = f"""
WITH {validation_ctes()}
SELECT batch_id, reason_code, count(*) AS reject_records, count(*) FILTER (reasons = reason_code) AS sole_reason_rows,
       (row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, reason_code))::INTEGER AS rank_position
FROM rejects JOIN rejected USING (batch_id, raw_row_num) GROUP BY batch_id, reason_code"""

QUALITY_SCORECARD = f"""
WITH {validation_ctes()},
members AS (
    SELECT batch_id, raw_row_num, unnest(['airline', 'booking_source']) AS dimension,
           coalesce(lower({trim("unnest([airline, booking_source])")}), '') AS member
    FROM raw_fares),
faults AS (
    SELECT dimension, member, reason_code FROM members JOIN rejects USING (batch_id, raw_row_num)
    GROUP BY dimension, member, reason_code
    QUALIFY row_number() OVER (PARTITION BY dimension, member ORDER BY count(*) DESC, reason_code) = 1)
SELECT dimension, member, count(*) AS rows_ingested, count(reasons) AS rows_rejected,
       count(reasons) / count(*) AS reject_rate, reason_code AS top_reason
FROM members LEFT JOIN rejected USING (batch_id, raw_row_num) LEFT JOIN faults USING (dimension, member)
GROUP BY ALL"""

REJECTED_ROWS_EXPORT = f"""
WITH {validation_ctes()}
SELECT batch_id, raw_row_num, reasons, {", ".join(f"coalesce({field}, '') AS {field}" for field in FIELDS)}
FROM raw_fares JOIN rejected USING (batch_id, raw_row_num)"""
