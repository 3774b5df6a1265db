SELECT app_id, round(clamped_us::DECIMAL(20, 0) * 0.001)::BIGINT AS elapsed_ms FROM {{clamped_handling_micros}}
