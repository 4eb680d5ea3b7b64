SELECT pickup_zone, hour_of_day, count(*) AS samples, avg(taxi_demand) AS avg_demand,
       min(taxi_demand) AS min_demand, max(taxi_demand) AS max_demand
FROM demand_dataset
WHERE pickup_zone IS NOT NULL
GROUP BY ALL
