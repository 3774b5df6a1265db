SELECT src_cat, measure, count(*) AS value_count,
    list(millis ORDER BY millis)[(value_count + 1) // 2] AS p50_ms,
    list(millis ORDER BY millis)[(9 * value_count + 9) // 10] AS p90_ms,
    max(millis) AS max_ms, avg(millis) AS mean_ms
FROM {{qualified_apls_mart}} UNPIVOT (millis FOR measure IN (tts, ttq, tte, tto, ttob, ttj))
WHERE millis > 0
GROUP BY src_cat, measure
