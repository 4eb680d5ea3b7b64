SELECT name AS column_name, value AS location_id, count(*) AS trip_rows, min(batch_no) AS first_batch
FROM (UNPIVOT (FROM typed_trips) ON pu_location_id, do_location_id)
ANTI JOIN taxi_zones ON locationid = value
GROUP BY ALL
