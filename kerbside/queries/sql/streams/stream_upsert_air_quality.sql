SELECT state_code, county_code, site_num, parameter_code, poc, date_local, time_local,
       observation_timestamp, sample_measurement, aqi, date_of_last_change, line_id
FROM silver_air
