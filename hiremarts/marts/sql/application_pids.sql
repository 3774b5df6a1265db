SELECT app_id, coalesce(pid, 0) AS pid FROM {{application_seats}}
