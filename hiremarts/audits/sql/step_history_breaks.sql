SELECT app_id, count(*) AS transitions, count(broke_at) AS breaks,
    min(broke_at) AS first_break_at, max(broke_at) AS last_break_at
FROM (
    SELECT app_id, if(stay_no > 1 AND from_step IS DISTINCT FROM step_before, state_change_date, NULL) AS broke_at
    FROM {{ordered_changes}}
)
GROUP BY app_id
HAVING breaks > 0
