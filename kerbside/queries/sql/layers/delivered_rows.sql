-- Every raw row of the four datasets; a valid one has its key and the first batch with that key.
WITH all_rows AS (
    SELECT 'taxi_zones' AS dataset_name, batch_no, locationid IS NOT NULL AS valid,
           locationid::VARCHAR AS key, NULL::TIMESTAMP AS event_time
    FROM taxi_zones
    UNION ALL
    SELECT 'taxi_trips', batch_no, reject_reasons = '', record_id, tpep_pickup_datetime
    FROM checked_trips
    UNION ALL
    SELECT 'weather', batch_no, reject_reasons = '', observation_timestamp::VARCHAR,
           observation_timestamp
    FROM checked_weather
    UNION ALL
    SELECT 'air_quality', batch_no, reject_reasons = '',
           (state_code, county_code, site_num, parameter_code, poc, date_local, time_local)::VARCHAR,
           observation_timestamp
    FROM checked_air
)
SELECT * REPLACE (if(valid, key, NULL) AS key),
       min(batch_no) OVER (PARTITION BY dataset_name, valid, key) AS first_batch
FROM all_rows
