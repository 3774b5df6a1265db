SELECT app_id, strftime(last_status_change_date, '%Y-%m-%d') AS changed_on FROM application
