WITH cells (mart, column_name, spelling) AS (
    SELECT 'nps', 'associated_step', associated_step FROM {{nps_mart}}
    UNION ALL
    SELECT 'position', name, value FROM {{position_mart}} UNPIVOT (value FOR name IN (
        org_unit_name, location_group, location, employment_type, jl_name, cs_name, skill_family,
        hm_name, ta_spoc_name, req_current_step, pos_current_step, closure_reason))
    UNION ALL
    SELECT 'qualified_apls', name, value
    FROM {{qualified_apls_mart}} UNPIVOT (value FOR name IN (src, src_cat, last_step_name, current_step_name, gender))
    UNION ALL
    SELECT 'rejected_apls', name, value
    FROM {{rejected_apls_mart}} UNPIVOT (value FOR name IN (from_step, rejection_code, rejection_reason))
)
SELECT mart, column_name,
    translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS label,
    count(*) AS spellings, first(spelling ORDER BY uses DESC, spelling) AS usual_spelling,
    sum(uses)::BIGINT AS row_count, row_count - max(uses) AS stray_rows
FROM (SELECT *, count(*) AS uses FROM cells GROUP BY ALL)
GROUP BY mart, column_name, label
HAVING spellings > 1
