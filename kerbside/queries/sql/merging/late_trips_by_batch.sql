WITH marked AS (
    SELECT batch_no, tpep_pickup_datetime AS pickup, 100 * year + month AS month,
           (SELECT max(tpep_pickup_datetime) FROM silver_trips WHERE batch_no < t.batch_no) AS mark
    FROM silver_trips t
)
SELECT batch_no, count(*) AS new_trips, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
       mark AS high_water_mark,
       count(*) FILTER (pickup <= mark) AS late_trips,
       count(DISTINCT month) - count(DISTINCT month) FILTER (mark IS NULL OR pickup > mark)
           AS missed_months
FROM marked
GROUP BY batch_no, mark
