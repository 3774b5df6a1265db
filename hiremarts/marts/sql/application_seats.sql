SELECT app_id, (SELECT max(pos_no) FROM req_positions WHERE application_id = app_id) AS pid FROM application
