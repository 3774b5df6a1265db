SELECT app_id, last_step_id, status_name AS last_step_name
FROM {{last_step_reached}} JOIN status_codes ON status_id = last_step_id
