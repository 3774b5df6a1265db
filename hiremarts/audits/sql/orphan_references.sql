-- For an empty table the job also gives rows of zeros, which this statement leaves out.
WITH links (link, target, id) AS (
    SELECT 'application.opening_id', 'opening', opening_id FROM application
    UNION ALL SELECT 'req_positions.req_id', 'opening', req_id FROM req_positions
    UNION ALL SELECT 'open_state_hist.opening_id', 'opening', opening_id FROM open_state_hist
    UNION ALL SELECT 'evaluation.application_id', 'application', application_id FROM evaluation
    UNION ALL SELECT 'application_exit.application_id', 'application', application_id FROM application_exit
    UNION ALL SELECT 'application_state_history.app_id', 'application', app_id FROM application_state_history
    UNION ALL SELECT 'req_positions.application_id', 'application', application_id FROM req_positions
    UNION ALL SELECT 'application.applicant_id', 'applicant', applicant_id FROM application
    UNION ALL SELECT 'opening.hiring_manager_emp_id', 'employee', hiring_manager_emp_id FROM opening
    UNION ALL SELECT 'opening.coordinator_employee_id', 'employee', coordinator_employee_id FROM opening
    UNION ALL SELECT 'open_state_hist.position_id', 'seat', position_id FROM open_state_hist
), targets (target, id) AS (
    SELECT 'opening', opening_id FROM opening
    UNION SELECT 'application', app_id FROM application
    UNION SELECT 'applicant', applicant_id FROM applicant_attributes
    UNION SELECT 'employee', employee_id FROM employee
    UNION SELECT 'seat', pos_no FROM req_positions
    UNION SELECT 'seat', 0
)
SELECT link, count(*) AS row_count, count(*) - count(links.id) AS null_rows,
    count(links.id) FILTER (targets.id IS NULL) AS orphan_rows,
    count(DISTINCT links.id) FILTER (targets.id IS NULL) AS orphan_values
FROM links LEFT JOIN targets ON targets.target = links.target AND targets.id = links.id
GROUP BY link
