SELECT app_id,
    greatest(0, round(epoch_us(last_status_change_date)::DECIMAL(20, 0) * 0.001)::BIGINT - epoch_ms) AS elapsed_ms
FROM application JOIN {{whole_arrival_millis}} USING (app_id)
