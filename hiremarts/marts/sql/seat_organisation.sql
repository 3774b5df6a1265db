SELECT pos_no,
    bu_id, (SELECT lookup_name FROM lookups WHERE kind = 'business_unit' AND lookup_id = bu_id) AS org_unit_name,
    location_id,
    (SELECT lookup_name FROM lookups WHERE kind = 'office_location' AND lookup_id = location_id) AS location,
    jl_id, (SELECT lookup_name FROM lookups WHERE kind = 'job_level' AND lookup_id = jl_id) AS jl_name,
    cr_stream_id, (SELECT lookup_name FROM lookups WHERE kind = 'career_stream' AND lookup_id = cr_stream_id) AS cs_name
FROM req_positions JOIN opening ON opening_id = req_id
WHERE pos_no IN (SELECT pid FROM {{position_mart}})
