SELECT tenant, associated_step, date_trunc('month', submitted_on)::DATE AS month_start, count(*) AS responses,
    count(*) FILTER (nps >= 9) AS promoters, count(*) FILTER (nps IN (7, 8)) AS passives,
    count(*) FILTER (nps <= 6) AS detractors, 100 * (promoters - detractors) / responses AS score
FROM {{nps_mart}} JOIN opening ON opening_id = rid
WHERE submitted_on IS NOT NULL AND nps BETWEEN 1 AND 10
GROUP BY tenant, associated_step, month_start
