"""DuckDB reference queries defining the expected output of the ``landing`` jobs."""

from faremart.plans.shared_sql import LANDING_CTES, small_integer, strip

LAND_EXTRACTS = f"WITH {LANDING_CTES} FROM landed"

HEADER_CONTRACT = f"WITH {LANDING_CTES} FROM header_problems"

SEED_LOOKUPS = f"""
WITH airports AS (
    SELECT upper({strip("airport_code")}) AS lookup_value, {strip("airport_name")} AS airport_name,
           {small_integer(strip("is_origin"))} <> 0 AS is_origin,
           {small_integer(strip("is_destination"))} <> 0 AS is_destination
    FROM ref_airports),
allowed AS (
    SELECT {strip("field_name")} AS field_name, {strip("allowed_value")} AS lookup_value,
           {strip("numeric_equivalent")} AS number
    FROM ref_allowed_values),
entries AS (
    SELECT 'airports' AS lookup, NULL AS field_name, *, NULL AS numeric_equivalent,
           lookup_value || airport_name || is_origin || is_destination IS NOT NULL
               AND count(*) OVER (PARTITION BY lower(lookup_value)) = 1 AS is_valid
    FROM airports
    UNION ALL
    SELECT 'allowed_values', field_name, lookup_value, NULL, NULL, NULL, {small_integer("number")},
           field_name || lookup_value IS NOT NULL AND (number IS NULL OR {small_integer("number")} IS NOT NULL)
               AND count(*) OVER (PARTITION BY lower(field_name), lower(lookup_value)) = 1
    FROM allowed)
SELECT *, (SELECT bool_and(is_valid) AND count(DISTINCT lookup) = 2 FROM entries) AS published FROM entries"""
