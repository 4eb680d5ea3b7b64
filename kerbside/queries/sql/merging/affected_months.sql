SELECT dataset_name, year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month,
       count(DISTINCT key) AS touched_keys
FROM touching_rows
WHERE batch_no > 3 AND dataset_name <> 'taxi_zones'
GROUP BY ALL
