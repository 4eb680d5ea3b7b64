SELECT dataset_name, batch_no,
       count(*) AS processed_rows,
       count(*) FILTER (NOT valid) AS rejected_rows,
       count(key) - count(DISTINCT key) AS repeated_rows,
       count(DISTINCT key) FILTER (batch_no = first_batch) AS inserted_keys,
       count(DISTINCT key) FILTER (batch_no > first_batch) AS matched_keys
FROM delivered_rows
GROUP BY ALL
