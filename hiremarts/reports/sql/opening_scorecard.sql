WITH seats AS {{position_mart}}, funnel AS {{qualified_apls_mart}}, rejected AS {{rejected_apls_mart}},
ratings AS (FROM {{nps_mart}} WHERE nps BETWEEN 1 AND 10)
SELECT rid,
    (SELECT count(*) FROM seats WHERE rid = listed.rid) AS positions,
    (SELECT min(req_approved_on) FROM seats WHERE rid = listed.rid) AS req_approved_on,
    (SELECT count(*) FROM funnel WHERE rid = listed.rid) AS applications,
    (SELECT count(joining_date) FROM funnel WHERE rid = listed.rid) AS joined,
    (SELECT count(*) FROM rejected WHERE rid = listed.rid) AS rejections,
    (SELECT from_step FROM rejected WHERE rid = listed.rid
     GROUP BY from_step ORDER BY count(*) DESC, from_step LIMIT 1) AS top_rejection_step,
    (SELECT count(*) FROM ratings WHERE rid = listed.rid) AS responses,
    (SELECT avg(nps) FROM ratings WHERE rid = listed.rid) AS mean_rating
FROM (SELECT DISTINCT rid FROM {{mart_keys}}) listed
