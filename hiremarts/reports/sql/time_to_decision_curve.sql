WITH waits AS (
    SELECT tenant, coalesce(application.status_id IN (13, 14, 15), false) AS is_decided,
        if(is_decided, last_status_change_date::DATE, DATE '2026-01-01') - created_date::DATE AS day_no
    FROM application JOIN opening USING (opening_id)
    WHERE created_date < TIMESTAMP '2026-01-01'
), daily AS (
    SELECT tenant, day_no, (sum(count(*)) OVER (PARTITION BY tenant ORDER BY day_no DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_decided) AS decided, count(*) FILTER (NOT is_decided) AS censored
    FROM waits
    WHERE day_no >= 0
    GROUP BY tenant, day_no
)
SELECT *, product(1 - decided / at_risk) OVER (PARTITION BY tenant ORDER BY day_no) AS undecided_share FROM daily
