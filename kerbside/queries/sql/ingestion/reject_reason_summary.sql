WITH verdicts AS (
    SELECT 'taxi_zones' AS dataset_name, batch_no, 'null_key' AS reject_reasons
    FROM taxi_zones WHERE locationid IS NULL
    UNION ALL SELECT 'taxi_trips', batch_no, reject_reasons FROM checked_trips
    UNION ALL SELECT 'weather', batch_no, reject_reasons FROM checked_weather
    UNION ALL SELECT 'air_quality', batch_no, reject_reasons FROM checked_air
)
SELECT dataset_name, reason, count(*) AS rejected_rows,
       count(*) FILTER (reject_reasons NOT LIKE '%,%') AS only_reason_rows,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM (SELECT *, unnest(string_split(reject_reasons, ',')) AS reason FROM verdicts)
WHERE reason <> ''
GROUP BY dataset_name, reason
