SELECT eval_id, applicant_nps, if(applicant_nps > 0, eval_by_time::DATE, NULL) AS submitted_on FROM evaluation
