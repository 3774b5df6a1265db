-- The same conversions on the merged rows.
WITH merged AS {{merge_extracts}}
SELECT * FROM (WITH offer_extracts AS (FROM merged) SELECT * FROM {{converted_fetches}})
