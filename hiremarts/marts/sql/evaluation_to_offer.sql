SELECT app_id, tto FROM {{funnel_durations}}
