SELECT * FROM {{qualified_apls_mart}}
