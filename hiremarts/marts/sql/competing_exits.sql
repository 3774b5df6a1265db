SELECT app_id, opening_id, application_exit.from_step AS exit_step_id, status_name AS from_step,
    exit_code AS rejection_code, exit_reason_category AS rejection_reason
FROM application_exit
JOIN status_codes ON status_codes.status_id = application_exit.from_step
JOIN application ON app_id = application_id
WHERE app_id IN {{eligible_rejections}}
