WITH seats AS (
    SELECT coordinator_employee_id, ta_spoc_name, seat.rid, joining_date,
        joining_date - coalesce(pos_approved_on, req_approved_on) AS gap, if(gap >= 0, gap, NULL) AS days
    FROM {{position_mart}} seat
    JOIN opening ON opening_id = seat.rid
    LEFT JOIN (FROM {{qualified_apls_mart}} WHERE pid <> 0) USING (pid)
)
SELECT coordinator_employee_id, ta_spoc_name, count(*) AS positions, count(DISTINCT rid) AS openings,
    count(joining_date) AS filled, count(days) AS timed,
    avg(days) AS mean_days, median(days) AS median_days, max(days) AS max_days
FROM seats
GROUP BY ALL
