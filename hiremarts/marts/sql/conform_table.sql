SELECT run_no, apl_id, coalesce(grade, '') AS grade, coalesce(annual_pay, 0) AS annual_pay,
    coalesce(bonus_value, 0) AS bonus, coalesce(notice_value, 0) AS notice_days,
    CASE WHEN relocation IS NULL THEN false ELSE relocation_value END AS relocation,
    start_value AS start_date, remarks, '' AS currency
FROM {{converted_offers}}
ANTI JOIN {{refused_offers}} USING (run_no, apl_id)
