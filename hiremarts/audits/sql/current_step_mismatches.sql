SELECT app_id,
    CASE
        WHEN to_step IS NULL THEN 'no_history'
        WHEN step_id IS NULL THEN 'no_step'
        WHEN step_id <> to_step THEN 'differs'
    END AS problem,
    step_id, to_step AS history_step, state_change_date AS history_at
FROM application LEFT JOIN (FROM {{ordered_changes}} WHERE left_at IS NULL) USING (app_id)
WHERE problem IS NOT NULL
