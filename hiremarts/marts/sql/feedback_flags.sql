SELECT eval_id, applicant_nps, coalesce(applicant_nps > 0, false) AS filled FROM evaluation
