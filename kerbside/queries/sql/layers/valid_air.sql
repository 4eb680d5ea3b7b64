SELECT * EXCLUDE (unreadable_columns, reject_reasons),
       (state_code, county_code, site_num, parameter_code, poc, date_local, time_local) AS key
FROM checked_air
WHERE reject_reasons = ''
