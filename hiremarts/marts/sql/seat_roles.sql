SELECT pos_no, hiring_manager_emp_id, hm_name, coordinator_employee_id, ta_spoc_name,
    (SELECT status_name FROM status_codes WHERE status_id = opening.status_id) AS req_current_step,
    (SELECT status_name FROM status_codes WHERE status_id = approved_status) AS pos_current_step
FROM req_positions JOIN opening ON opening_id = req_id JOIN {{position_mart}} ON pid = pos_no
