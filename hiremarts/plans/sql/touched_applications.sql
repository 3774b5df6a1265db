SELECT DISTINCT app_id
FROM (
    SELECT app_id, greatest(created_date, last_status_change_date, offer_released_date,
                            offer_acceptance_date, joined_date) AS touched_at
    FROM application
    UNION ALL SELECT app_id, state_change_date FROM application_state_history
    UNION ALL SELECT application_id, greatest(eval_start_time, eval_by_time) FROM evaluation
    UNION ALL
    SELECT app_id, state_enter_date FROM application JOIN open_state_hist USING (opening_id) WHERE position_id = 0
)
WHERE app_id IN (SELECT app_id FROM application) AND touched_at >= TIMESTAMP '2025-10-01'
