SELECT app_id,
    (SELECT min(state_enter_date) FROM open_state_hist entry
     WHERE entry.opening_id = app.opening_id AND entry.status_id = 3 AND position_id = 0) AS approved_at,
    (SELECT min(state_change_date) FROM {{qualifying_transitions}} change
     WHERE change.app_id = app.app_id) AS first_qualified_at,
    (SELECT max(state_change_date) FROM {{qualifying_transitions}} change
     WHERE change.app_id = app.app_id) AS last_qualified_at,
    (SELECT min(eval_start_time) FROM evaluation
     WHERE application_id = app.app_id AND evaluation.status_id IN (9001, 9002)) AS first_eval_at,
    (SELECT max(eval_by_time) FROM evaluation WHERE application_id = app.app_id) AS last_eval_at,
    (SELECT count(*) FROM evaluation WHERE application_id = app.app_id) AS evaluations
FROM application app
