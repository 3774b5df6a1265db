SELECT org_unit_name, location_group, jl_name, pos_current_step, count(*) AS positions,
    count(DISTINCT rid) AS openings, count(pos_approved_on) AS approved, count(closure_reason) AS with_closure_reason
FROM {{position_mart}}
GROUP BY CUBE (org_unit_name, location_group, jl_name, pos_current_step)
HAVING positions > 0
