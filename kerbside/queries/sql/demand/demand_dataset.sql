SELECT pickup_hour, pu_location_id, pickup_zone, pickup_borough, count(*) AS taxi_demand,
       temp, rhum, prcp, coco, air_quality_measurement, air_quality_aqi,
       hour(pickup_hour)::INTEGER AS hour_of_day,
       (dayofweek(pickup_hour) + 1)::INTEGER AS day_of_week, month
FROM gold_integrated_trips
GROUP BY ALL
