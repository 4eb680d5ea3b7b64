SELECT line_id, observation_timestamp, rhum, prcp, snwd, unreadable_columns, reject_reasons
FROM checked_weather
WHERE reject_reasons <> ''
