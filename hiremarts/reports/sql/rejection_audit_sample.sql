SELECT apl_id, tenant, from_step, rejection_reason, rejected_on,
    count(*) OVER (PARTITION BY tenant, from_step) AS stratum_size, stratum_size / ceil(stratum_size / 50) AS weight
FROM {{rejected_apls_mart}} JOIN opening ON opening_id = rid
QUALIFY row_number() OVER (PARTITION BY tenant, from_step ORDER BY sha256(apl_id::VARCHAR)) <= ceil(stratum_size / 50)
