WITH eligible AS (
    SELECT 'nps' AS mart, ids FROM {{eligible_evaluations}}
    UNION ALL SELECT 'position', ids FROM {{eligible_positions}}
    UNION ALL SELECT 'qualified_apls', ids FROM {{eligible_applications}}
    UNION ALL SELECT 'rejected_apls', ids FROM {{eligible_rejections}}
)
SELECT mart, ids, row_number() OVER (PARTITION BY mart ORDER BY ids) AS key_rank, (key_rank - 1) // 500 + 1 AS batch_no
FROM eligible
