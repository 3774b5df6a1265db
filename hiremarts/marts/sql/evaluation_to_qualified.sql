SELECT app_id, tte FROM {{funnel_durations}}
