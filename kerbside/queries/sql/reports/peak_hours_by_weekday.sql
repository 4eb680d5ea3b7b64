SELECT (dayofweek(tpep_pickup_datetime) + 1)::INTEGER AS day,
       hour(tpep_pickup_datetime)::INTEGER AS peak_hour, count(*) AS trips
FROM silver_trips
GROUP BY day, peak_hour
QUALIFY rank() OVER (PARTITION BY day ORDER BY count(*) DESC) = 1
