SELECT tenant, application.*
FROM application JOIN opening ON opening.opening_id = application.opening_id
WHERE regexp_full_match(tenant, '[a-z_][a-z0-9_]{0,62}')
