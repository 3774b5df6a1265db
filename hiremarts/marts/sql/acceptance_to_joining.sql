SELECT app_id, ttj FROM {{funnel_durations}}
