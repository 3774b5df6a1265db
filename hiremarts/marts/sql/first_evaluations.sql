SELECT application_id AS app_id, min(eval_start_time) FILTER (status_id IN (9001, 9002)) AS first_eval_at
FROM evaluation
GROUP BY ALL
