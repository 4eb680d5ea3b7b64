WITH touched AS (SELECT *, strftime(event_time, '%Y-%m') AS month FROM touching_rows)
SELECT batch_no,
       coalesce(string_agg(DISTINCT dataset_name, ',' ORDER BY dataset_name), '') AS changed_datasets,
       coalesce(string_agg(DISTINCT month, ',' ORDER BY month), '') AS months,
       CASE WHEN batch_no = (SELECT min(batch_no) FROM delivered_rows) THEN 'full'
            WHEN bool_or(dataset_name = 'taxi_zones') THEN 'full'
            WHEN count(month) > 0 THEN 'months'
            ELSE 'none' END AS gold_refresh,
       count(*) FILTER (dataset_name = 'taxi_trips') > 0 AS refresh_daily
FROM (SELECT DISTINCT batch_no FROM delivered_rows) LEFT JOIN touched USING (batch_no)
GROUP BY batch_no
