SELECT tpep_pickup_datetime::DATE::TIMESTAMP AS pickup_day,
       avg(epoch(date_trunc('second', tpep_dropoff_datetime))
           - epoch(date_trunc('second', tpep_pickup_datetime))) AS avg_duration_sec
FROM silver_trips JOIN silver_zones ON location_id = pu_location_id
GROUP BY ALL
