SELECT * EXCLUDE (unreadable_columns, reject_reasons) FROM checked_weather
WHERE reject_reasons = ''
QUALIFY row_number() OVER (PARTITION BY observation_timestamp ORDER BY batch_no DESC, line_id DESC) = 1
