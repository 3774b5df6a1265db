SELECT later.app_id, applicant_id, count(*) OVER (PARTITION BY later.app_id) AS recent_rejections,
    rejected.app_id AS rejected_app_id,
    (epoch_us(later.created_date) - epoch_us(rejected.last_status_change_date)) // 86400000000 AS days_since,
    coalesce(later.opening_id = rejected.opening_id, false) AS same_opening
FROM application later JOIN application rejected USING (applicant_id)
WHERE rejected.status_id = 13 AND rejected.app_id <> later.app_id
    AND rejected.last_status_change_date < later.created_date
    AND rejected.last_status_change_date >= later.created_date - INTERVAL 180 DAY
QUALIFY row_number() OVER (
    PARTITION BY later.app_id ORDER BY rejected.last_status_change_date DESC, rejected.app_id DESC
) = 1
