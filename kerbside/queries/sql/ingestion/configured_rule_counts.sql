WITH failures AS (
    SELECT batch_no,
           passenger_count IS NULL AS passengers_present,
           coalesce(trim(store_and_fwd_flag, ' '), '') IN ('', 'NA', 'N/A', 'NULL') AS flag_present,
           coalesce(fare_amount < 0, false) AS fare_range,
           coalesce(trip_distance NOT BETWEEN 0 AND 500, false) AS distance_range,
           passengers_present OR flag_present OR fare_range OR distance_range AS any_rule
    FROM taxi_trips
)
SELECT batch_no, name AS rule_name, count(*) AS checked_rows, count(*) FILTER (value) AS failed_rows
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE batch_no))
GROUP BY ALL
