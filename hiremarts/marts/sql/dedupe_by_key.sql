SELECT run_no, extract_no, apl_id, row_no, grade, annual_pay, bonus, notice_days, relocation, start_date, remarks,
    count(*) OVER fetches AS rows_seen
FROM offer_extracts
WHERE apl_id IS NOT NULL
WINDOW fetches AS (PARTITION BY run_no, extract_no, apl_id)
QUALIFY row_no = max(row_no) OVER fetches
