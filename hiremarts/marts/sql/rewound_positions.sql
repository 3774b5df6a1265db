-- The register by the state entries in `history`. The inner WITH clause hides the source tables from its statement.
WITH latest AS (
    SELECT opening_id, position_id, status_id AS status_then FROM history
    QUALIFY row_number() OVER (PARTITION BY opening_id, position_id ORDER BY state_enter_date DESC, status_id DESC) = 1
), openings_then AS (
    SELECT opening.* REPLACE (status_then AS status_id)
    FROM opening JOIN latest ON latest.opening_id = opening.opening_id AND position_id = 0
), seats_then AS (
    SELECT req_positions.* REPLACE (status_then AS approved_status)
    FROM req_positions JOIN latest ON opening_id = req_id AND position_id = pos_no
)
SELECT * FROM (
    WITH opening AS (FROM openings_then), req_positions AS (FROM seats_then), open_state_hist AS (FROM history)
    SELECT * FROM {{position_mart}}
)
