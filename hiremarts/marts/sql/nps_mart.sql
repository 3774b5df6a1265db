SELECT * REPLACE (coalesce(associated_step, '') AS associated_step, coalesce(nps, 0) AS nps)
FROM {{feedback_before_defaults}}
