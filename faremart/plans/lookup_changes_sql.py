"""DuckDB reference queries defining the expected output of the ``lookup_changes`` jobs."""

from faremart.plans.shared_sql import strip, trim, validation_ctes

_EDITS_CTE = f"""
edits AS (
    FROM (SELECT lower({strip("field_name")}) AS field_name, upper({strip("lookup_value")}) AS lookup_value,
                 {strip("lookup_detail")} AS lookup_detail, {strip("change_type")} AS change_type, changed_at, change_id
          FROM (SELECT field_name, lookup_value, lookup_detail, change_type, changed_at, change_id FROM lookup_changes
                UNION ALL SELECT 'airport', airport_code, airport_name, 'upsert', '-infinity'::TIMESTAMP, NULL
                          FROM ref_airports
                UNION ALL SELECT field_name, allowed_value, numeric_equivalent, 'upsert', '-infinity'::TIMESTAMP, NULL
                          FROM ref_allowed_values))
    WHERE field_name IS NOT NULL AND lookup_value IS NOT NULL AND change_type IN ('upsert', 'delete'))"""

_ORDER_BY_LATEST = "ORDER BY changed_at DESC, change_id DESC, lookup_detail NULLS LAST"

_ENTRIES_CTES = f"""{_EDITS_CTE},
entries AS (
    SELECT field_name, lookup_value, lookup_detail, change_id FROM edits
    QUALIFY row_number() OVER (PARTITION BY field_name, lookup_value {_ORDER_BY_LATEST}) = 1
        AND change_type = 'upsert')"""

MERGE_LOOKUP_CHANGES = f"WITH {_ENTRIES_CTES} FROM entries"

_UPDATED_LOOKUP_CTES = f"""{_ENTRIES_CTES},
airports AS (SELECT lookup_value AS code FROM entries WHERE field_name = 'airport'),
allowed AS (SELECT DISTINCT field_name AS field, lower(lookup_value) AS label, 0 AS number FROM entries)"""

REPLAY_REJECTS = f"""
SELECT batch_id, raw_row_num,
       CASE WHEN b.reasons IS NULL THEN 'released' WHEN a.reasons IS NULL THEN 'withdrawn' ELSE 'still_rejected' END
           AS outcome,
       coalesce(a.reasons, '') AS reasons_before, coalesce(b.reasons, '') AS reasons_after
FROM (WITH {validation_ctes()} FROM rejected) a
FULL JOIN (WITH {validation_ctes(lookups=_UPDATED_LOOKUP_CTES)} FROM rejected) b USING (batch_id, raw_row_num)
WHERE a.reasons IS DISTINCT FROM b.reasons"""


def _as_of_ingest(role: str) -> str:
    return f"""
    SELECT batch_id, raw_row_num, coalesce(change_type = 'upsert', false) AS {role}_known,
           CASE change_type WHEN 'upsert' THEN lookup_detail END AS {role}_listed_name
    FROM raw_fares LEFT JOIN edits
      ON field_name = 'airport' AND lookup_value = upper({trim(f"{role}_code")}) AND changed_at <= ingested_at
    QUALIFY row_number() OVER (PARTITION BY batch_id, raw_row_num {_ORDER_BY_LATEST}) = 1"""


AIRPORTS_AS_OF_INGEST = f"""
WITH {_EDITS_CTE}
FROM ({_as_of_ingest("source")}) JOIN ({_as_of_ingest("destination")}) USING (batch_id, raw_row_num)"""
