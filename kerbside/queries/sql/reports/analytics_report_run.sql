SELECT 'monthly_zone_demand' AS report, count(*) AS row_count FROM monthly_zone_demand
UNION ALL SELECT 'distance_by_weather', count(*) FROM distance_by_weather
UNION ALL SELECT 'demand_by_air_quality', count(*) FROM demand_by_air_quality
UNION ALL SELECT 'zone_weather_variation', count(*) FROM zone_weather_variation
UNION ALL SELECT 'peak_hours_by_weekday', count(*) FROM peak_hours_by_weekday
UNION ALL SELECT 'monthly_demand_trend', count(*) FROM monthly_demand_trend
UNION ALL SELECT 'zone_weather_variation_2024', count(*) FROM zone_weather_variation_2024
UNION ALL SELECT 'zone_weather_trip_counts', count(*) FROM zone_weather_trip_counts
UNION ALL SELECT 'top_fare_days', count(*) FROM top_fare_days
UNION ALL SELECT 'weather_impact_ranking', count(*) FROM weather_impact_ranking
