SELECT app_id, approved_at FROM {{application_milestones}}
