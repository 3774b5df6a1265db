WITH edges AS (
    SELECT hiring_manager_emp_id, unnest([eval_start_time, eval_by_time]) AS instant, unnest([1, -1]) AS change
    FROM evaluation JOIN application ON app_id = application_id JOIN opening USING (opening_id)
    WHERE evaluation.status_id IN (9001, 9002) AND eval_by_time > eval_start_time AND hiring_manager_emp_id IS NOT NULL
), levels AS (
    SELECT *, sum(change) OVER timeline AS running, epoch_us(lead(instant) OVER timeline) - epoch_us(instant) AS micros
    FROM edges
    WINDOW timeline AS (PARTITION BY hiring_manager_emp_id ORDER BY instant)
)
SELECT hiring_manager_emp_id, count(*) // 2 AS evaluations, max(running)::BIGINT AS peak,
    first(instant ORDER BY running DESC, instant) AS peak_at, sum(micros) FILTER (running > 0) / 3600e6 AS busy_hours
FROM levels
GROUP BY ALL
