WITH latest AS {{dedupe_by_key}}
SELECT run_no, apl_id, pay.grade, pay.annual_pay, pay.bonus,
    CASE WHEN terms.row_no IS NOT NULL THEN terms.notice_days ELSE pay.notice_days END AS notice_days,
    terms.relocation,
    CASE WHEN notes.row_no IS NOT NULL THEN notes.start_date ELSE terms.start_date END AS start_date,
    notes.remarks
FROM (FROM latest WHERE extract_no = 1) pay
FULL JOIN (FROM latest WHERE extract_no = 2) terms USING (run_no, apl_id)
FULL JOIN (FROM latest WHERE extract_no = 3) notes USING (run_no, apl_id)
