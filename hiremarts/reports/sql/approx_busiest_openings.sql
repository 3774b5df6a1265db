SELECT opening_id, tenant, count(*) AS applications,
    (sum(count(*)) OVER (PARTITION BY tenant))::BIGINT AS tenant_applications
FROM application JOIN opening USING (opening_id)
GROUP BY opening_id, tenant
QUALIFY 100 * applications >= tenant_applications
