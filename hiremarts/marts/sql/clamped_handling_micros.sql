SELECT app_id, epoch_us(last_status_change_date) - epoch_us(created_date) AS signed_us,
    if(signed_us > 0, signed_us, 0) AS clamped_us
FROM application
