WITH lifetimes AS (
    SELECT tenant, req_id, pos_approved_at,
        (SELECT min(state_enter_date) FROM open_state_hist entry
         WHERE entry.opening_id = req_id AND position_id = pos_no AND entry.status_id IN (6, 7, 8)
             AND state_enter_date >= pos_approved_at) AS ended_at
    FROM {{approval_dates}} JOIN opening ON opening_id = req_id
), open_seats AS (
    SELECT tenant, req_id, taken_at::DATE AS snapshot_day, taken_at::DATE - pos_approved_at::DATE AS days
    FROM lifetimes
    JOIN generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) snapshots (taken_at)
        ON pos_approved_at < taken_at AND taken_at <= coalesce(ended_at, 'infinity')
)
SELECT tenant, snapshot_day,
    CASE WHEN days <= 30 THEN '0-30' WHEN days <= 90 THEN '31-90' WHEN days <= 180 THEN '91-180' ELSE '181+' END
        AS age_band,
    count(*) AS positions, count(DISTINCT req_id) AS openings, avg(days) AS mean_age_days
FROM open_seats
GROUP BY ALL
