SELECT air_quality_category, total_trips, mean_trip_distance AS avg_trip_distance,
       mean_fare_amount AS avg_fare, mean_passenger_count AS avg_passengers, data_source, schema_version
FROM trip_means
WHERE air_quality_category IS NOT NULL
