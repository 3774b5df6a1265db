SELECT * FROM application_state_history WHERE from_step = 701 AND to_step = 702
