WITH history AS (
    SELECT * FROM open_state_hist WHERE status_id IS NOT NULL AND state_enter_date < TIMESTAMP '2025-01-01'
)
SELECT * FROM {{rewound_positions}}
