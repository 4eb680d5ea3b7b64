WITH cleaned AS (
    SELECT *, nullif(nullif(nullif(nullif(trim(store_and_fwd_flag, ' '), ''), 'NA'), 'N/A'), 'NULL')
               AS flag,
           lower(regexp_extract(flag, '^\s*(\w+)\s*$', 1)) AS word
    FROM taxi_trips
)
SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count::SMALLINT AS passenger_count, trip_distance::FLOAT AS trip_distance,
       ratecodeid, word IN ('y', 'yes', 't', 'true', '1') AS store_and_fwd_flag,
       pulocationid, dolocationid, payment_type::SMALLINT AS payment_type,
       COLUMNS('amount|extra|tax|surcharge|fee')::VARCHAR::DECIMAL(10, 2)
FROM cleaned
WHERE coalesce(word IN ('y', 'yes', 't', 'true', '1', 'n', 'no', 'f', 'false', '0'), true)
  AND coalesce(passenger_count, 0) BETWEEN -32768 AND 32767
  AND coalesce(payment_type, 0) BETWEEN -32768 AND 32767
  AND NOT coalesce(isfinite(trip_distance) AND abs(trip_distance) > 3.4028235E38, false)
  AND coalesce(list_max([abs(x) FOR x IN [*COLUMNS('amount|extra|tax|surcharge|fee')]]), 0)
      < 99999999.995
