SELECT * EXCLUDE record_id FROM checked_trips WHERE reject_reasons <> ''
