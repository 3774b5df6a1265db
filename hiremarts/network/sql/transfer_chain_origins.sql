WITH RECURSIVE documents AS (
    SELECT app_id, CASE WHEN json_valid(app_meta_data) THEN app_meta_data END AS document FROM application
), moved AS (
    SELECT app_id, try_cast(json_extract_string(document, '$.movedFromAppId') AS BIGINT) AS parent
    FROM documents
    WHERE json_type(document, '$.movedFromAppId') IN ('BIGINT', 'UBIGINT')
        AND parent IN (SELECT app_id FROM application)
), descent (app_id, origin_app_id, moves, origin_source_id, origin_created_date) AS (
    SELECT app_id, app_id, 0::BIGINT, source_id, created_date FROM application ANTI JOIN moved USING (app_id)
    UNION ALL
    SELECT moved.app_id, origin_app_id, moves + 1, origin_source_id, origin_created_date
    FROM descent JOIN moved ON parent = descent.app_id
)
SELECT * EXCLUDE (parent), moves IS NULL AS cyclic FROM moved LEFT JOIN descent USING (app_id)
