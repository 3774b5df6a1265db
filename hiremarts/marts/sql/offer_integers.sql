WITH judged AS (
    SELECT *,
        concat_ws(',',
            CASE WHEN bonus IS NOT NULL AND bonus_value IS NULL THEN 'bonus' END,
            CASE WHEN notice_days IS NOT NULL AND notice_value IS NULL THEN 'notice_days' END) AS bad
    FROM {{converted_fetches}}
)
SELECT row_no, coalesce(apl_id, 0) AS apl_id, coalesce(bonus_value, 0) AS bonus,
    coalesce(notice_value, 0) AS notice_days, NULL AS bad_columns
FROM judged WHERE bad = ''
UNION ALL SELECT row_no, NULL, NULL, NULL, bad FROM judged WHERE bad <> ''
