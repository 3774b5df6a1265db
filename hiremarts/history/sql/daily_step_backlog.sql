WITH stays AS {{application_step_intervals}},
days AS (
    SELECT unnest(generate_series(min(entered_at::DATE), max(entered_at::DATE), INTERVAL 1 DAY))::DATE AS on_day
    FROM stays
), spans AS (
    SELECT step_id, entered_at::DATE AS first_day, coalesce(left_at::DATE, 'infinity') AS gone_on, count(*) AS stays
    FROM stays
    GROUP BY ALL
), standing AS (
    SELECT on_day, step_id, sum(stays)::BIGINT AS applications
    FROM days JOIN spans ON first_day <= on_day AND on_day < gone_on
    GROUP BY ALL
)
SELECT today.*, today.applications - coalesce(yesterday.applications, 0) AS net_change
FROM standing today
LEFT JOIN standing yesterday ON yesterday.step_id = today.step_id AND yesterday.on_day = today.on_day - 1
