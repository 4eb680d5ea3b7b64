WITH early AS (SELECT locationid FROM taxi_zones WHERE batch_no <= 1 AND locationid IS NOT NULL),
released AS (
    SELECT record_id, count(*) AS released_rows
    FROM checked_trips
    WHERE reject_reasons = ''
      AND (pu_location_id NOT IN (FROM early) OR do_location_id NOT IN (FROM early))
    GROUP BY 1
)
SELECT record_id, year, month, pickup_hour, pu_location_id, do_location_id, pickup_zone,
       dropoff_zone, temp, air_quality_measurement, released_rows
FROM gold_integrated_trips JOIN released USING (record_id)
