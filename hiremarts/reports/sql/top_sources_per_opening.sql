SELECT rid, row_number() OVER (PARTITION BY rid ORDER BY joined DESC, applications DESC, src) AS source_rank,
    src, applications, joined, applications / sum(applications) OVER (PARTITION BY rid) AS share
FROM (
    SELECT rid, src, count(*) AS applications, count(joining_date) AS joined FROM {{qualified_apls_mart}} GROUP BY ALL
)
QUALIFY source_rank <= 3
