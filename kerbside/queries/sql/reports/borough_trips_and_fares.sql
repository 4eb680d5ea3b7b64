SELECT borough, count(*) AS trips, avg(fare_amount) AS avg_fare
FROM silver_trips JOIN silver_zones ON location_id = pu_location_id
GROUP BY borough
