SELECT ids FROM {{eligible_applications}} ORDER BY ids
