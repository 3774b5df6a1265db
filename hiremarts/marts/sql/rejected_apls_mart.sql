SELECT rid, apl_id, coalesce(from_step, '') AS from_step, coalesce(rejection_code, '') AS rejection_code,
    coalesce(rejection_reason, '') AS rejection_reason, rejected_on::DATE AS rejected_on
FROM {{rejections_before_defaults}}
