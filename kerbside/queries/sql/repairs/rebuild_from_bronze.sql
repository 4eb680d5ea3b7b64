WITH judged AS (
    SELECT *, reject_reasons = '' AS passed,
           passed AND passenger_count IS NOT NULL AND store_and_fwd_flag IS NOT NULL
               AND coalesce(fare_amount >= 0, true)
               AND coalesce(trip_distance BETWEEN 0 AND 500, true) AS passes
    FROM checked_trips
)
SELECT year(tpep_pickup_datetime)::INTEGER AS year, month(tpep_pickup_datetime)::INTEGER AS month,
       count(*) AS bronze_rows,
       count(*) FILTER (NOT passed) AS rejected_before,
       count(*) FILTER (NOT passes) AS rejected_after,
       count(DISTINCT record_id) FILTER (passed) AS silver_before,
       count(DISTINCT record_id) FILTER (passes) AS silver_after,
       silver_after AS gold_after, silver_after AS daily_trips_after
FROM judged
GROUP BY 1, 2
