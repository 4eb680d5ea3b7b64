WITH known AS (SELECT locationid FROM taxi_zones WHERE locationid IS NOT NULL)
SELECT * EXCLUDE overflows,
       concat_ws(',',
           CASE WHEN overflows THEN 'bad_type' END,
           CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup' END,
           CASE WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff' END,
           CASE WHEN passenger_count < 0 THEN 'negative_passengers' END,
           CASE WHEN trip_distance < 0 THEN 'negative_distance' END,
           CASE WHEN pu_location_id IS NOT NULL AND pu_location_id NOT IN (FROM known)
                THEN 'unknown_pickup_zone' END,
           CASE WHEN do_location_id IS NOT NULL AND do_location_id NOT IN (FROM known)
                THEN 'unknown_dropoff_zone' END) AS reject_reasons
FROM keyed_trips
