SELECT line_id, site_num, observation_timestamp, sample_measurement, unreadable_columns, reject_reasons
FROM checked_air
WHERE reject_reasons <> ''
