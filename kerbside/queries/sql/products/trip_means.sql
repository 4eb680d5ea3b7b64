-- Trips and their exactly rounded means, grouped in five ways that `grouped_by` tells apart.
WITH millionths AS (
    SELECT date_trunc('day', pickup_hour)::TIMESTAMP AS day, pickup_zone, pickup_borough, coco,
           CASE WHEN round(air_quality_measurement, 9) >= 25 THEN 'Poor'
                WHEN round(air_quality_measurement, 9) >= 10 THEN 'Moderate'
                WHEN air_quality_measurement IS NOT NULL THEN 'Good' END AS air_quality_category,
           (COLUMNS('^(trip_distance|fare_amount|passenger_count|temp|rhum|prcp)$') * 1e6)::HUGEINT
               AS 'mean_\1'
    FROM gold_integrated_trips
)
SELECT CASE 0 WHEN grouping(day) THEN 'day' WHEN grouping(pickup_zone) THEN 'zone'
              WHEN grouping(pickup_borough) THEN 'borough' WHEN grouping(coco) THEN 'weather'
              ELSE 'air' END AS grouped_by,
       day, pickup_zone, pickup_borough, coco, air_quality_category, count(*) AS total_trips,
       (sign(sum(COLUMNS('^mean_')))
        * ((abs(sum(COLUMNS('^mean_'))) + 5000 * count(COLUMNS('^mean_')))
           // nullif(10000 * count(COLUMNS('^mean_')), 0)))::DOUBLE / 100,
       'integrated_taxi_trips' AS data_source, '1.0' AS schema_version
FROM millionths
GROUP BY GROUPING SETS (day, pickup_zone, pickup_borough, coco, air_quality_category)
