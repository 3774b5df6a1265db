SELECT app_id, app.opening_id, entry.status_id AS status_then, state_enter_date AS status_since,
    entry.status_id IN (3, 4, 5) AS was_active
FROM application app
LEFT JOIN (FROM open_state_hist WHERE position_id = 0 AND status_id IS NOT NULL) entry
    ON entry.opening_id = app.opening_id AND state_enter_date <= created_date
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY state_enter_date DESC, entry.status_id DESC) = 1
