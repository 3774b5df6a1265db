WITH rates AS (
    SELECT tenant, jl_id,
        coalesce(nullif(translate(trim(gender, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
                 'unknown') AS gender_group,
        count(*) AS applications, count(joining_date) AS joined, joined / applications AS join_rate
    FROM {{qualified_apls_mart}} JOIN opening ON opening_id = rid
    WHERE jl_id IS NOT NULL
    GROUP BY tenant, jl_id, gender_group
), judged AS (
    SELECT *, if(applications >= 30 AND gender_group <> 'unknown', join_rate, NULL) AS comparable FROM rates
)
SELECT * EXCLUDE (comparable), comparable / nullif(max(comparable) OVER (PARTITION BY tenant, jl_id), 0) AS impact_ratio
FROM judged
