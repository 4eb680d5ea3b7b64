SELECT record_id, count(*) AS copies, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM keyed_trips
GROUP BY record_id
