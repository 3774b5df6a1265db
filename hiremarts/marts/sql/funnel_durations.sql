SELECT app_id,
    max(millis) FILTER (measure = 'tts') AS tts,
    max(millis) FILTER (measure = 'ttq') AS ttq,
    max(millis) FILTER (measure = 'tte') AS tte,
    max(millis) FILTER (measure = 'tto') AS tto,
    max(millis) FILTER (measure = 'ttob') AS ttob,
    max(millis) FILTER (measure = 'ttj') AS ttj
FROM {{stage_spans}}
GROUP BY app_id
