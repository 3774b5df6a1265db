SELECT opening_id FROM row_updates WHERE updated_at >= TIMESTAMP '2025-10-01'
