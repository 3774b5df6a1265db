WITH outcomes AS (
    SELECT associated_step, apl_id, if(nps BETWEEN 1 AND 10, nps, NULL) AS rating,
        CASE
            WHEN apl_id IN (SELECT apl_id FROM {{rejected_apls_mart}}) THEN 'rejected'
            WHEN apl_id IN (SELECT apl_id FROM {{qualified_apls_mart}} WHERE joining_date IS NOT NULL) THEN 'joined'
            ELSE 'other'
        END AS outcome
    FROM {{nps_mart}}
)
SELECT associated_step, outcome, count(*) AS evaluations, count(DISTINCT apl_id) AS applications,
    count(rating) AS responses, count(rating) / count(*) AS response_rate, avg(rating) AS mean_rating
FROM outcomes
GROUP BY ALL
