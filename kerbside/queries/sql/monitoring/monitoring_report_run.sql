SELECT 'monitor_validation_failures' AS report, count(*) AS row_count,
       count(DISTINCT dataset_name) AS datasets
FROM monitor_validation_failures
UNION ALL
SELECT 'monitor_mean_run_time', count(*), count(DISTINCT dataset_name) FROM monitor_mean_run_time
UNION ALL
SELECT 'monitor_rejected_per_run', count(*), count(DISTINCT dataset_name) FROM monitor_rejected_per_run
UNION ALL
SELECT 'monitor_run_time_trend', count(*), count(DISTINCT dataset_name) FROM monitor_run_time_trend
UNION ALL
SELECT 'monitor_run_summary', count(*), count(DISTINCT dataset_name) FROM monitor_run_summary
UNION ALL
SELECT 'monitor_failed_runs', count(*), count(DISTINCT dataset_name) FROM monitor_failed_runs
