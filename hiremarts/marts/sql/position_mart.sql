SELECT pos_no AS pid, req_id AS rid,
    coalesce(unit.lookup_name, '') AS org_unit_name,
    coalesce(office.location_group, '') AS location_group,
    coalesce(office.lookup_name, '') AS location,
    coalesce(employment_type, '') AS employment_type,
    coalesce(band.lookup_name, '') AS jl_name,
    coalesce(track.lookup_name, '') AS cs_name,
    coalesce(skill_family, '') AS skill_family,
    manager.full_name AS hm_name,
    coordinator.full_name AS ta_spoc_name,
    req_approved_at::DATE AS req_approved_on,
    pos_approved_at::DATE AS pos_approved_on,
    coalesce(opening_state.status_name, '') AS req_current_step,
    coalesce(seat_state.status_name, '') AS pos_current_step,
    archival_reason AS closure_reason
FROM req_positions
JOIN {{approval_dates}} USING (pos_no, req_id)
JOIN {{active_openings}} active ON opening_id = req_id
JOIN lookups unit ON unit.kind = 'business_unit' AND unit.lookup_id = bu_id
JOIN lookups office ON office.kind = 'office_location' AND office.lookup_id = location_id
JOIN lookups band ON band.kind = 'job_level' AND band.lookup_id = jl_id
JOIN lookups track ON track.kind = 'career_stream' AND track.lookup_id = cr_stream_id
JOIN {{employee_names}} manager ON manager.employee_id = hiring_manager_emp_id
JOIN {{employee_names}} coordinator ON coordinator.employee_id = coordinator_employee_id
JOIN status_codes opening_state ON opening_state.status_id = active.status_id
JOIN status_codes seat_state ON seat_state.status_id = approved_status
