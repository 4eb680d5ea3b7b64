SELECT CASE WHEN coalesce(round(air_quality_measurement, 9), 25) >= 25 THEN 'Poor'
            WHEN round(air_quality_measurement, 9) >= 10 THEN 'Moderate'
            ELSE 'Good' END AS air_quality_category,
       ((200 * count(*) // count(DISTINCT pickup_hour) + 1) // 2) / 100 AS avg_hourly_demand
FROM gold_integrated_trips
GROUP BY ALL
