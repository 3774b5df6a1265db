SELECT app_id, created_date, first_eval_at, last_eval_at, evaluations
FROM application JOIN {{application_milestones}} USING (app_id)
WHERE evaluations > 0
