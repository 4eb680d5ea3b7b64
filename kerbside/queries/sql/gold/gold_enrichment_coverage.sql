SELECT year, month, count(*) AS trips,
       count(*) - count(pickup_zone) AS no_pickup_zone,
       count(*) - count(dropoff_zone) AS no_dropoff_zone,
       count(*) - count(temp) AS no_temp,
       count(*) - count(coco) AS no_coco,
       count(*) - count(air_quality_measurement) AS no_air_measurement,
       count(*) - count(air_quality_aqi) AS no_aqi
FROM gold_integrated_trips
GROUP BY year, month
