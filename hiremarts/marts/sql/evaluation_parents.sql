SELECT eval_id, application_id, opening_id, tenant
FROM evaluation JOIN application ON app_id = application_id JOIN opening USING (opening_id)
WHERE eval_id IN {{eligible_evaluations}}
