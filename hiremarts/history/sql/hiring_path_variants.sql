WITH stays AS (
    SELECT *, stay_no = min(stay_no) OVER visits AS is_first, entered_at > min(entered_at) OVER visits AS is_return
    FROM {{application_step_intervals}}
    WINDOW visits AS (PARTITION BY app_id, step_id)
), routes AS (
    SELECT string_agg(step_id, '>' ORDER BY stay_no) FILTER (is_first) AS path, bool_or(is_return) AS reworked,
        (epoch_us(max(entered_at)) - epoch_us(min(entered_at))) / 86400e6 AS days
    FROM stays
    GROUP BY app_id
)
SELECT path, count(*) AS applications, count(*) / (SELECT count(*) FROM routes) AS share,
    count(*) FILTER (reworked) AS with_rework, avg(days) AS mean_days
FROM routes
GROUP BY path
