-- For an empty mart the job also gives rows of zeros, which this statement leaves out.
WITH typed_cells AS (
    SELECT 'nps' AS mart, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM {{nps_mart}}) ON COLUMNS(*))
    UNION ALL SELECT 'position', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM {{position_mart}}) ON COLUMNS(*))
    UNION ALL SELECT 'qualified_apls', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM {{qualified_apls_mart}}) ON COLUMNS(*))
    UNION ALL SELECT 'rejected_apls', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM {{rejected_apls_mart}}) ON COLUMNS(*))
)
SELECT mart, name AS column_name, count(*) AS row_count, count(*) - count(value[2]) AS null_count,
    count(*) FILTER (value IN (['BIGINT', '0'], ['VARCHAR', ''], ['BOOLEAN', 'false'])) AS default_count,
    count(DISTINCT value[2]) AS distinct_count
FROM typed_cells
GROUP BY ALL
