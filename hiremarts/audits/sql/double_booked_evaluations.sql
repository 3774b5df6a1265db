SELECT min(eval_id) AS first_eval_id, max(eval_id) AS last_eval_id, count(*) AS bookings,
    application_id, eval_start_time, applicant_nps
FROM evaluation
WHERE application_id IS NOT NULL AND eval_start_time IS NOT NULL
GROUP BY application_id, associated_step_id, status_id, applicant_nps, eval_start_time, eval_by_time
HAVING bookings > 1
