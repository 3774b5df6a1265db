SELECT * FROM {{position_mart}}
