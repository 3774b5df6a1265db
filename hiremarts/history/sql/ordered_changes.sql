-- The distinct step changes, numbered along each application's history.
SELECT *, row_number() OVER history AS stay_no, lag(to_step) OVER history AS step_before,
    lead(state_change_date) OVER history AS left_at
FROM (SELECT DISTINCT * FROM application_state_history)
WHERE app_id IS NOT NULL AND to_step IS NOT NULL AND state_change_date IS NOT NULL
WINDOW history AS (PARTITION BY app_id ORDER BY state_change_date, to_step, from_step NULLS FIRST)
