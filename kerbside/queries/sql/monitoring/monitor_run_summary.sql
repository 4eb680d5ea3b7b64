SELECT ingestion_timestamp,
       * EXCLUDE (ingestion_timestamp, error_message)
         REPLACE (round(execution_time_seconds::DECIMAL(30, 9), 2)::DOUBLE AS execution_time_seconds)
FROM run_log
