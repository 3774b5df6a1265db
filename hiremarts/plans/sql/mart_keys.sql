-- The key and opening of every row of the four marts.
SELECT 'nps' AS mart, eval_id AS ids, rid FROM {{nps_mart}}
UNION ALL SELECT 'position', pid, rid FROM {{position_mart}}
UNION ALL SELECT 'qualified_apls', apl_id, rid FROM {{qualified_apls_mart}}
UNION ALL SELECT 'rejected_apls', apl_id, rid FROM {{rejected_apls_mart}}
