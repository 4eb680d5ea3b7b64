SELECT coco, total_trips, mean_trip_distance AS avg_trip_distance, mean_fare_amount AS avg_fare,
       mean_passenger_count AS avg_passengers, mean_temp AS avg_temperature,
       mean_rhum AS avg_humidity, mean_prcp AS avg_precipitation, data_source, schema_version
FROM trip_means
WHERE coco IS NOT NULL
