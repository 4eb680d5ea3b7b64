SELECT state_code, county_code, site_num, parameter_code, poc, date_local, time_local,
       sample_measurement, aqi
FROM silver_air
QUALIFY date_local = max(date_local) OVER ()
