SELECT * EXCLUDE reject_reasons,
       year(tpep_pickup_datetime)::INTEGER AS year, month(tpep_pickup_datetime)::INTEGER AS month
FROM checked_trips
WHERE reject_reasons = ''
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_no) = 1
