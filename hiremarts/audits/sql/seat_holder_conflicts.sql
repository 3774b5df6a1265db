SELECT pos_no, req_id, application_id,
    CASE
        WHEN app_id IS NULL THEN 'unknown_holder'
        WHEN opening_id <> req_id THEN 'other_opening'
        WHEN status_id IN (13, 14) THEN 'holder_left'
        WHEN count(*) OVER (PARTITION BY application_id) > 1 THEN 'several_seats'
    END AS problem
FROM req_positions LEFT JOIN application ON app_id = application_id
WHERE application_id IS NOT NULL
QUALIFY problem IS NOT NULL
