SELECT app_id, ttq FROM {{funnel_durations}}
