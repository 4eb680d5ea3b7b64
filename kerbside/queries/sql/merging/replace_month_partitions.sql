SELECT year, month, year < 2024 AS replaced, count(*) AS rows_before,
       count(*) FILTER (tpep_pickup_datetime >= '2023-12-15') AS rows_after
FROM silver_trips
GROUP BY year, month
