SELECT t.*, origin.zone AS pickup_zone, origin.borough AS pickup_borough,
       destination.zone AS dropoff_zone, destination.borough AS dropoff_borough,
       w.temp, w.rhum, w.prcp, w.coco, w.humidity, a.air_quality_measurement, a.air_quality_aqi
FROM (SELECT *, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour FROM ingest_taxi_trips) t
LEFT JOIN silver_zones origin ON origin.location_id = t.pu_location_id
LEFT JOIN silver_zones destination ON destination.location_id = t.do_location_id
LEFT JOIN silver_weather w ON w.observation_timestamp = t.pickup_hour
LEFT JOIN hourly_city_air_quality a ON a.air_quality_hour = t.pickup_hour
