SELECT app_id, (epoch_us(created_date)::DECIMAL(20, 0) * 0.001)::DECIMAL(20, 3) AS epoch_ms FROM application
