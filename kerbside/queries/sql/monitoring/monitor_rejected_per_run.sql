SELECT ingestion_timestamp, dataset_name, processed_records, rejected_records FROM run_log
