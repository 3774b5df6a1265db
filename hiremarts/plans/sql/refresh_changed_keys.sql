SELECT * FROM {{qualified_apls_mart}} WHERE apl_id IN {{touched_applications}}
