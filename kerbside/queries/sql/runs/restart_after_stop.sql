SELECT year(c.tpep_pickup_datetime)::INTEGER AS year, month(c.tpep_pickup_datetime)::INTEGER AS month,
       count(*) AS bronze_rows,
       count(*) FILTER (reject_reasons <> '') AS rejected_rows,
       count(DISTINCT g.record_id) AS silver_rows,
       silver_rows AS gold_rows,
       count(DISTINCT g.record_id) FILTER (g.temp IS NOT NULL) AS trips_with_weather,
       silver_rows AS daily_trips
FROM checked_trips c
LEFT JOIN gold_integrated_trips g ON g.record_id = if(reject_reasons = '', c.record_id, NULL)
GROUP BY 1, 2
