SELECT app_id,
    CASE WHEN json_type(document, '$.lastStepReached') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(round(try_cast(json_extract_string(document, '$.lastStepReached') AS DOUBLE)) AS BIGINT)
    END AS last_step_id
FROM (SELECT app_id, CASE WHEN json_valid(app_meta_data) THEN app_meta_data END AS document FROM application)
