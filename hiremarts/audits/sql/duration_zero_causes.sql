SELECT measure,
    CASE
        WHEN start_us IS NULL THEN 'no_start'
        WHEN end_us IS NULL THEN 'no_end'
        WHEN end_us < start_us THEN 'backward'
        WHEN millis = 0 THEN 'zero'
        ELSE 'positive'
    END AS cause,
    count(*) AS applications,
    count(*) / (SELECT count(*) FROM {{qualified_apls_mart}}) AS share
FROM {{stage_spans}}
WHERE app_id IN (SELECT apl_id FROM {{qualified_apls_mart}})
GROUP BY measure, cause
