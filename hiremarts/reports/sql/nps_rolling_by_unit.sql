WITH responses AS (
    SELECT bu_id, submitted_on AS on_day, CASE WHEN nps >= 9 THEN 100 WHEN nps <= 6 THEN -100 ELSE 0 END AS points
    FROM {{nps_mart}} JOIN opening ON opening_id = rid
    WHERE submitted_on IS NOT NULL AND nps BETWEEN 1 AND 10 AND bu_id IS NOT NULL
)
SELECT DISTINCT bu_id, on_day, count(*) OVER recent AS responses, avg(points) OVER recent AS score,
    avg(points) OVER earlier AS previous_score
FROM responses
WINDOW recent AS (PARTITION BY bu_id ORDER BY on_day RANGE INTERVAL 89 DAY PRECEDING),
    earlier AS (PARTITION BY bu_id ORDER BY on_day
                RANGE BETWEEN INTERVAL 179 DAY PRECEDING AND INTERVAL 90 DAY PRECEDING)
