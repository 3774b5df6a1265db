SELECT app_id, round(epoch_ms)::BIGINT AS epoch_ms FROM {{exact_arrival_millis}}
