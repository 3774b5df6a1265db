-- One row per application and stage, with both ends in microseconds and the duration in milliseconds.
WITH ends AS (
    SELECT app_id,
        unnest(['tts', 'ttq', 'tte', 'tto', 'ttob', 'ttj']) AS measure,
        epoch_us(unnest([created_date, created_date, first_eval_at, last_eval_at,
                         offer_released_date, offer_acceptance_date])) AS start_us,
        epoch_us(unnest([approved_at, last_qualified_at, last_qualified_at, offer_released_date,
                         offer_acceptance_date, joined_date])) AS end_us
    FROM application JOIN {{application_milestones}} USING (app_id)
)
SELECT *, greatest(0, CASE
    WHEN measure IN ('ttob', 'ttj')
        THEN (end_us + 500 * sign(end_us)::BIGINT) // 1000 - (start_us + 500 * sign(start_us)::BIGINT) // 1000
    ELSE (end_us - start_us + 500) // 1000
END) AS millis
FROM ends
