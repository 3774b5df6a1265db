-- DuckDB reads the first of repeated JSON fields, so documents that repeat the field are tested by hand.
WITH parsed AS (
    SELECT app_id, app_meta_data, CASE WHEN json_valid(app_meta_data) THEN app_meta_data END AS document
    FROM application
), typed AS (
    SELECT *, json_type(document, '$.lastStepReached') AS kind,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN round(try_cast(json_extract_string(document, '$.lastStepReached') AS DOUBLE)) END AS code
    FROM parsed
)
SELECT app_id,
    CASE
        WHEN app_meta_data IS NULL THEN 'no_metadata'
        WHEN document IS NULL THEN 'invalid'
        WHEN kind IS NULL THEN 'missing'
        WHEN code IS NULL THEN 'not_number'
        WHEN status_id IS NULL THEN 'unknown_step'
        ELSE 'ok'
    END AS outcome,
    status_id AS last_step_id,
    CASE WHEN status_id IS NOT NULL THEN coalesce(status_name, '') END AS last_step_name
FROM typed
LEFT JOIN status_codes ON status_id = code
