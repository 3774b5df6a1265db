SELECT app_id, stay_no, to_step AS step_id, state_change_date AS entered_at, left_at,
    (epoch_us(left_at) - epoch_us(state_change_date) + 500) // 1000 AS dwell_ms
FROM {{ordered_changes}}
