WITH dropped AS (
    SELECT mart, ids FROM {{eligible_key_batches}} ANTI JOIN {{mart_keys}} USING (mart, ids)
)
SELECT mart, ids, 'step' AS reason FROM dropped WHERE mart = 'nps'
UNION ALL
SELECT mart, ids, CASE
    WHEN NOT EXISTS (FROM lookups WHERE kind = 'business_unit' AND lookup_id = bu_id) THEN 'business_unit'
    WHEN NOT EXISTS (FROM lookups WHERE kind = 'office_location' AND lookup_id = location_id) THEN 'office_location'
    WHEN NOT EXISTS (FROM lookups WHERE kind = 'job_level' AND lookup_id = jl_id) THEN 'job_level'
    WHEN NOT EXISTS (FROM lookups WHERE kind = 'career_stream' AND lookup_id = cr_stream_id) THEN 'career_stream'
    WHEN NOT EXISTS (FROM employee WHERE employee_id = hiring_manager_emp_id) THEN 'hiring_manager'
    WHEN NOT EXISTS (FROM employee WHERE employee_id = coordinator_employee_id) THEN 'coordinator'
    WHEN NOT EXISTS (FROM status_codes WHERE status_codes.status_id = opening.status_id) THEN 'opening_status'
    ELSE 'position_status'
END
FROM dropped JOIN req_positions ON pos_no = ids JOIN opening ON opening_id = req_id
WHERE mart = 'position'
UNION ALL
SELECT mart, ids, CASE
    WHEN NOT EXISTS (FROM lookups WHERE kind = 'source' AND lookup_id = source_id) THEN 'source'
    WHEN ids NOT IN (SELECT app_id FROM {{application_sources}}) THEN 'source_category'
    WHEN NOT EXISTS (FROM status_codes WHERE status_codes.status_id = step_id) THEN 'current_step'
    WHEN outcome <> 'ok' THEN 'last_step'
    ELSE 'attributes'
END
FROM dropped JOIN application ON app_id = ids JOIN {{last_step_reached}} USING (app_id)
WHERE mart = 'qualified_apls'
UNION ALL
SELECT mart, ids, if(EXISTS (FROM application_exit WHERE application_id = ids), 'exit_step', 'exit')
FROM dropped
WHERE mart = 'rejected_apls'
