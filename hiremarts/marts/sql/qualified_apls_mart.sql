SELECT opening_id AS rid, pid, app_id AS apl_id,
    coalesce(src, '') AS src, coalesce(src_cat, '') AS src_cat,
    last_step_name, coalesce(status_name, '') AS current_step_name,
    joined_date::DATE AS joining_date,
    tts, ttq, tte, tto, ttob, ttj, gender
FROM application
JOIN {{application_sources}} USING (app_id)
JOIN {{application_pids}} USING (app_id)
JOIN {{last_step_reached}} USING (app_id)
JOIN {{funnel_durations}} USING (app_id)
JOIN (SELECT applicant_id, max(gender) AS gender FROM applicant_attributes GROUP BY ALL) USING (applicant_id)
JOIN status_codes ON status_codes.status_id = step_id
WHERE outcome = 'ok' AND app_id IN {{eligible_applications}}
