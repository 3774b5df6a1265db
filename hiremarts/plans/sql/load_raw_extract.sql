SELECT apl_id, run_no, grade, annual_pay, bonus, notice_days
FROM {{dedupe_by_key}}
WHERE extract_no = 1
QUALIFY run_no = max(run_no) OVER (PARTITION BY apl_id)
