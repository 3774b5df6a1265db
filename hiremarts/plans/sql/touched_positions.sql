WITH edits AS (FROM row_updates WHERE updated_at >= TIMESTAMP '2025-10-01')
SELECT pos_no
FROM req_positions LEFT JOIN opening ON opening_id = req_id
WHERE pos_no IN (SELECT pos_no FROM edits)
    OR req_id IN (SELECT opening_id FROM edits)
    OR hiring_manager_emp_id IN (SELECT employee_id FROM edits)
    OR coordinator_employee_id IN (SELECT employee_id FROM edits)
    OR req_id IN (SELECT opening_id FROM open_state_hist WHERE state_enter_date >= TIMESTAMP '2025-10-01')
