SELECT dataset_name,
       ((sum((execution_time_seconds * 1e9)::HUGEINT) // count(*) + 5000000) // 10000000)::DOUBLE / 100
           AS avg_execution_time_seconds
FROM run_log
WHERE status = 'success'
GROUP BY ALL
