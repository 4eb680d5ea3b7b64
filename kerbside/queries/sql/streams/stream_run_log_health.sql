SELECT dataset_name, count(*) AS runs, count(*) FILTER (status = 'failed') AS failed_runs,
       sum(validation_failures)::BIGINT AS total_validation_failures,
       avg(execution_time_seconds) FILTER (status = 'success') AS avg_execution_time_seconds,
       max(ingestion_timestamp) AS last_run_at
FROM run_log
GROUP BY dataset_name
