SELECT pos_no, req_id,
    min(state_enter_date) AS req_approved_at,
    min(state_enter_date) FILTER (position_id = 0) AS whole_approved_at,
    min(state_enter_date) FILTER (position_id = pos_no) AS pos_approved_at,
    count(DISTINCT state_enter_date) FILTER (position_id = pos_no) AS pos_approvals
FROM req_positions
LEFT JOIN open_state_hist ON opening_id = req_id AND status_id = 3
GROUP BY pos_no, req_id
