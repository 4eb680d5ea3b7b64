-- The valid rows that change Silver: all but trips that an earlier batch brought.
SELECT * FROM delivered_rows WHERE valid AND (dataset_name <> 'taxi_trips' OR batch_no = first_batch)
