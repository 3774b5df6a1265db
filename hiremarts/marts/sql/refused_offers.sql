SELECT run_no, apl_id, bonus, notice_days,
    concat_ws(',',
        CASE WHEN bonus IS NOT NULL AND bonus_value IS NULL THEN 'bonus' END,
        CASE WHEN notice_days IS NOT NULL AND notice_value IS NULL THEN 'notice_days' END) AS bad_columns
FROM {{converted_offers}}
WHERE bad_columns <> ''
