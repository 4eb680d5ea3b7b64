WITH forecasts AS (
    SELECT split, taxi_demand,
           coalesce(
               avg(taxi_demand) FILTER (split = 'train' AND pickup_zone IS NOT NULL)
                   OVER (PARTITION BY pickup_zone, hour_of_day),
               avg(taxi_demand) FILTER (split = 'train') OVER ()) - taxi_demand AS miss,
           avg(taxi_demand) OVER (PARTITION BY split) - taxi_demand AS spread
    FROM split_demand
)
SELECT split, count(*) AS row_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       1 - sum(miss * miss) / nullif(sum(spread * spread), 0) AS r2
FROM forecasts
WHERE miss IS NOT NULL
GROUP BY split
