WITH demand AS (
    SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, pulocationid, count(*) AS trips
    FROM taxi_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0
    GROUP BY ALL
), last_zones AS (
    SELECT DISTINCT ON (locationid) * FROM taxi_zones ORDER BY batch_no DESC, line_id DESC
), last_weather AS (
    SELECT DISTINCT ON (observation_timestamp) * FROM checked_weather
    WHERE rhum BETWEEN 0 AND 100 AND prcp >= 0
    ORDER BY batch_no DESC, line_id DESC
), city_air AS (
    SELECT date_trunc('hour', observation_timestamp) AS air_hour, avg(c.sample_measurement) AS mean
    FROM checked_air c JOIN air_quality raw USING (line_id)
    WHERE raw.state_name = 'New York'
      AND raw.county_name IN ('New York', 'Kings', 'Queens', 'Bronx', 'Richmond')
    GROUP BY ALL
)
SELECT pickup_hour, pulocationid AS pu_location_id, zone AS pickup_zone, borough AS pickup_borough,
       trips AS taxi_demand, temp, rhum, prcp, mean AS air_quality_measurement,
       hour(pickup_hour)::INTEGER AS hour_of_day,
       (dayofweek(pickup_hour) + 1)::INTEGER AS day_of_week, month(pickup_hour)::INTEGER AS month
FROM demand
LEFT JOIN last_zones ON locationid = pulocationid
LEFT JOIN last_weather ON observation_timestamp = pickup_hour
LEFT JOIN city_air ON air_hour = pickup_hour
