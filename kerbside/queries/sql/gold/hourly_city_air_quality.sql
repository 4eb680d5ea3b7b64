SELECT date_trunc('hour', observation_timestamp) AS air_quality_hour, count(*) AS readings,
       avg(sample_measurement) AS air_quality_measurement, avg(aqi) AS air_quality_aqi
FROM silver_air
WHERE state_name = 'New York' AND county_name IN ('New York', 'Kings', 'Queens', 'Bronx', 'Richmond')
GROUP BY ALL
