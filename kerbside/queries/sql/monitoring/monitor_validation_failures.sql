SELECT dataset_name, total_validation_failures FROM stream_run_log_health
