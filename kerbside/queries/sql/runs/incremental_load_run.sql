WITH runs AS (SELECT unnest([1, 2, 3]) AS run_no, dataset_name FROM dataset_names),
found AS (
    SELECT *, if(batch_no <= 3 OR dataset_name = 'taxi_zones', 1, 2) AS run_no FROM delivered_rows
)
SELECT run_no, dataset_name, if(count(valid) = 0, 'no_new_files', 'success') AS status,
       1::BIGINT AS schema_version,
       count(valid) AS processed_records,
       count(DISTINCT key) FILTER (run_no = 1 OR first_batch > 3) AS inserted_records,
       count(key) - if(dataset_name = 'taxi_trips', inserted_records, count(DISTINCT key))
           AS duplicate_records,
       count(*) FILTER (NOT valid) AS rejected_records,
       rejected_records AS validation_failures
FROM runs LEFT JOIN found USING (run_no, dataset_name)
GROUP BY run_no, dataset_name
