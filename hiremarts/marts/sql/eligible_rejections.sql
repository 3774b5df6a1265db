SELECT app_id AS ids
FROM application
WHERE status_id = 13 AND opening_id IN (SELECT opening_id FROM {{public_openings}})
