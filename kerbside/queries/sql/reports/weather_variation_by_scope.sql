-- The ranking over all trips, and that over the trips of 2024 with its lower threshold.
WITH scoped AS (
    SELECT 'all' AS scope, 30 AS min_hours, * FROM gold_integrated_trips
    UNION ALL
    SELECT '2024', 5, * FROM gold_integrated_trips WHERE year = 2024
), rates AS (
    SELECT scope, pickup_zone, coco, count(*) / count(DISTINCT pickup_hour) AS rate
    FROM scoped
    GROUP BY scope, min_hours, pickup_zone, coco
    HAVING count(DISTINCT pickup_hour) >= min_hours
), scores AS (
    SELECT scope, pickup_zone, count(coco) AS distinct_weather_types,
           floor(avg(rate) * 100 + 0.500000001) / 100 AS baseline_avg_trips,
           floor(min(rate) * 100 + 0.500000001) / 100 AS min_weather_avg,
           floor(max(rate) * 100 + 0.500000001) / 100 AS max_weather_avg,
           floor(stddev_samp(rate) * 100 + 0.500000001) / 100 AS weather_stddev,
           floor(stddev_samp(rate) / avg(rate) * 10000 + 0.500000001) / 10000 AS weather_variation_score
    FROM rates
    GROUP BY scope, pickup_zone
)
SELECT *, row_number() OVER (
           PARTITION BY scope ORDER BY weather_variation_score DESC, pickup_zone NULLS LAST
       )::INTEGER AS zone_rank
FROM scores
WHERE distinct_weather_types >= 2
