SELECT coco, total_trips, avg_trip_distance, avg_fare,
       row_number() OVER (ORDER BY total_trips DESC, coco)::INTEGER AS weather_rank
FROM product_weather_impact
