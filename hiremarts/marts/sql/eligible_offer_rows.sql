SELECT apl_id, * EXCLUDE (apl_id)
FROM offer_extracts
WHERE apl_id IN (SELECT app_id FROM application JOIN {{public_openings}} USING (opening_id))
