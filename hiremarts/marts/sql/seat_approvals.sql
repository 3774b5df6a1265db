SELECT pos_no, req_id, pos_approved_at FROM {{approval_dates}}
