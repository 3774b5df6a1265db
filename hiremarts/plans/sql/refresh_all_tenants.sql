WITH expected AS (
    SELECT tenant, unnest(['nps', 'position', 'qualified_apls', 'rejected_apls']) AS mart
    FROM (SELECT DISTINCT tenant FROM opening WHERE regexp_full_match(tenant, '[a-z_][a-z0-9_]{0,62}'))
), stored_rows AS (
    SELECT tenant, mart, ids, rid FROM {{mart_keys}} JOIN opening ON opening_id = rid
)
SELECT tenant, mart, count(ids) AS row_count, count(DISTINCT rid) AS opening_count,
    min(ids) AS min_key, max(ids) AS max_key
FROM expected LEFT JOIN stored_rows USING (tenant, mart)
GROUP BY ALL
