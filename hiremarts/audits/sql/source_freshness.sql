WITH events (table_name, opening_id, event_at) AS (
    SELECT 'application', opening_id, created_date FROM application
    UNION ALL SELECT 'open_state_hist', opening_id, state_enter_date FROM open_state_hist
    UNION ALL
    SELECT 'application_state_history', opening_id, state_change_date
    FROM application_state_history JOIN application USING (app_id)
    UNION ALL
    SELECT 'evaluation', opening_id, eval_start_time FROM evaluation JOIN application ON app_id = application_id
), latest AS (
    SELECT tenant, table_name, max(event_at) AS latest_at
    FROM events JOIN opening USING (opening_id) WHERE event_at <= TIMESTAMP '2026-01-01' GROUP BY ALL
), expected AS (
    SELECT DISTINCT tenant,
        unnest(['application', 'open_state_hist', 'application_state_history', 'evaluation']) AS table_name
    FROM opening
)
SELECT *, (epoch_us(TIMESTAMP '2026-01-01') - epoch_us(latest_at)) / 86400e6 AS days_behind
FROM expected LEFT JOIN latest USING (tenant, table_name)
