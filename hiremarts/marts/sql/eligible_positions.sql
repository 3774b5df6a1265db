SELECT pos_no AS ids FROM req_positions WHERE req_id IN (SELECT opening_id FROM {{active_openings}})
