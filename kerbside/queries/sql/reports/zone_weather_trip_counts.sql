SELECT pickup_zone AS zone, coco, count(*) AS total_trips
FROM gold_integrated_trips
WHERE pu_location_id IN (SELECT location_id FROM silver_zones)
  AND pickup_hour IN (SELECT observation_timestamp FROM silver_weather)
GROUP BY ALL
