SELECT * EXCLUDE (run_no)
FROM {{conform_table}}
WHERE apl_id IN (SELECT apl_id FROM {{eligible_offer_rows}})
QUALIFY run_no = max(run_no) OVER (PARTITION BY apl_id)
