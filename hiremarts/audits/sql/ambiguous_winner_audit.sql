WITH candidates AS (
    SELECT application_id AS app_id, 'exit' AS detail
    FROM (SELECT DISTINCT * FROM application_exit WHERE from_step IN (SELECT status_id FROM status_codes))
    UNION ALL SELECT app_id, 'transition' FROM (SELECT DISTINCT * FROM {{qualifying_transitions}})
    UNION ALL SELECT application_id, 'position' FROM req_positions
    UNION ALL
    SELECT app_id, 'gender' FROM application JOIN (SELECT DISTINCT * FROM applicant_attributes) USING (applicant_id)
)
SELECT app_id, detail, count(*) AS candidates
FROM candidates SEMI JOIN application USING (app_id)
GROUP BY ALL
HAVING count(*) > 1
