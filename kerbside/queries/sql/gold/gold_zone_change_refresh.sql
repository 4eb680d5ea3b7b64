WITH first_list AS (
    SELECT * FROM clean_zones
    WHERE batch_no <= 1
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY batch_no DESC, line_id DESC) = 1
)
SELECT year, month, pu_location_id, pickup_zone, pickup_borough, count(*) AS trips,
       count(*) FILTER ((pickup_zone, pickup_borough, dropoff_zone, dropoff_borough)
           IS DISTINCT FROM (origin.zone, origin.borough, destination.zone, destination.borough)
       ) AS relabeled_trips
FROM gold_integrated_trips
LEFT JOIN first_list origin ON origin.location_id = pu_location_id
LEFT JOIN first_list destination ON destination.location_id = do_location_id
GROUP BY ALL
