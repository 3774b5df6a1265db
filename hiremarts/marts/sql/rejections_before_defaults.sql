SELECT opening_id AS rid, app_id AS apl_id, from_step, rejection_code, rejection_reason,
    last_status_change_date AS rejected_on
FROM {{competing_exits}} JOIN application USING (app_id, opening_id)
QUALIFY row_number() OVER (
    PARTITION BY app_id ORDER BY exit_step_id DESC, rejection_code DESC NULLS LAST, rejection_reason DESC NULLS LAST
) = 1
