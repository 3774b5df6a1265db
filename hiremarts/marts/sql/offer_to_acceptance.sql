SELECT app_id, ttob FROM {{funnel_durations}}
