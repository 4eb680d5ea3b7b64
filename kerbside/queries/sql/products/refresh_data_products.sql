WITH sizes(product, row_count, trips) AS (
    SELECT 'daily_mobility_summary', count(*), sum(total_trips) FROM product_daily_mobility
    UNION ALL SELECT 'taxi_zone_statistics', count(*), sum(total_trips) FROM product_zone_statistics
    UNION ALL SELECT 'weather_impact_summary', count(*), sum(total_trips) FROM product_weather_impact
    UNION ALL SELECT 'quality_impact_summary', count(*), sum(total_trips) FROM product_air_quality_impact
    UNION ALL SELECT 'borough_mobility_summary', count(*), sum(total_trips) FROM product_borough_mobility
)
SELECT product, row_count, coalesce(trips, 0)::BIGINT AS total_trips,
       (SELECT count(*) FROM gold_integrated_trips) - total_trips AS trips_left_out
FROM sizes
