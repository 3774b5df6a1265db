SELECT opening_id AS req_id, min(state_enter_date) AS req_approved_at
FROM open_state_hist
WHERE status_id = 3
GROUP BY ALL
