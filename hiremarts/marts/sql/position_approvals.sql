SELECT opening_id AS req_id, position_id AS pos_no,
    min(state_enter_date) AS pos_approved_at, count(DISTINCT state_enter_date) AS pos_approvals
FROM open_state_hist
WHERE status_id = 3
GROUP BY ALL
