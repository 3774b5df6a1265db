SELECT app_id AS ids
FROM application
WHERE opening_id IN (SELECT opening_id FROM {{active_openings}} WHERE NOT confidential)
