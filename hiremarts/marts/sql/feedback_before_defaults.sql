SELECT eval_id, opening_id AS rid, app_id AS apl_id, status_name AS associated_step, applicant_nps AS nps,
    coalesce(applicant_nps > 0, false) AS filled,
    CASE WHEN filled THEN eval_by_time::DATE END AS submitted_on
FROM evaluation
JOIN application ON app_id = application_id
JOIN status_codes ON status_codes.status_id = associated_step_id
WHERE eval_id IN {{eligible_evaluations}}
