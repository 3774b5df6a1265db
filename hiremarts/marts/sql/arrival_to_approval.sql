SELECT app_id, tts FROM {{funnel_durations}}
