SELECT CASE WHEN src_cat IS NULL THEN 'total' WHEN src IS NULL THEN 'category' ELSE 'source' END AS grain,
    src_cat, src, count(*) AS applications, count(DISTINCT rid) AS openings, count(*) FILTER (pid <> 0) AS placed,
    count(joining_date) AS joined, joined / applications AS join_rate,
    avg(ttq) FILTER (ttq > 0) / 86400000 AS mean_ttq_days
FROM {{qualified_apls_mart}}
GROUP BY ROLLUP (src_cat, src)
HAVING applications > 0
