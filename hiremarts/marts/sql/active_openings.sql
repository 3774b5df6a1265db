SELECT * FROM opening WHERE status_id IN (3, 4, 5)
