SELECT * FROM {{rejected_apls_mart}} WHERE apl_id IN {{touched_applications}} OR rid IN {{edited_openings}}
