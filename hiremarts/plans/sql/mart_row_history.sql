WITH loaded AS (
    SELECT *, (grade, annual_pay, bonus, notice_days, relocation, start_date, remarks, currency) AS compared
    FROM {{conform_table}}
    WHERE apl_id IN (SELECT apl_id FROM {{eligible_offer_rows}})
), openers AS (
    FROM loaded QUALIFY compared IS DISTINCT FROM lag(compared) OVER (PARTITION BY apl_id ORDER BY run_no)
)
SELECT apl_id, row_number() OVER runs AS version_no, run_no AS valid_from_run, lead(run_no) OVER runs AS valid_to_run,
    * EXCLUDE (apl_id, run_no, compared)
FROM openers
WINDOW runs AS (PARTITION BY apl_id ORDER BY run_no)
