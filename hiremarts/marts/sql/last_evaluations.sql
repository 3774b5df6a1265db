SELECT application_id AS app_id, max(eval_by_time) AS last_eval_at FROM evaluation GROUP BY ALL
