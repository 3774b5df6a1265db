WITH cells AS (
    SELECT run_no,
        unnest(['grade', 'annual_pay', 'bonus', 'notice_days', 'relocation', 'start_date', 'remarks', 'currency'])
            AS column_name,
        unnest([grade IS NULL, annual_pay IS NULL, bonus IS NULL, notice_days IS NULL, relocation IS NULL,
                start_date IS NULL, remarks IS NULL, true]) AS was_null,
        unnest([false, false, bonus_value IS NULL, notice_value IS NULL, relocation_value IS NULL,
                start_value IS NULL, false, false]) AS became_null
    FROM {{converted_offers}}
)
SELECT run_no, column_name,
    count(*) FILTER (NOT was_null AND NOT became_null) AS kept,
    count(*) FILTER (was_null) AS defaulted,
    count(*) FILTER (NOT was_null AND became_null) AS failed
FROM cells
GROUP BY ALL
