SELECT app_id AS apl_id, created_date, approved_at, last_qualified_at, first_eval_at, last_eval_at,
    offer_released_date, offer_acceptance_date, joined_date
FROM application JOIN {{application_milestones}} USING (app_id)
WHERE app_id IN (SELECT apl_id FROM {{qualified_apls_mart}})
