SELECT ingestion_timestamp, dataset_name, execution_time_seconds FROM run_log
