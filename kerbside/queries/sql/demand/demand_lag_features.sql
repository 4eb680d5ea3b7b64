SELECT d.pickup_hour, d.pu_location_id, d.taxi_demand,
       coalesce(any_value(p.taxi_demand), 0) AS prev_hour_demand,
       count(e.taxi_demand) AS earlier_samples, avg(e.taxi_demand) AS same_hour_mean
FROM demand_dataset d
LEFT JOIN demand_dataset p
    ON p.pu_location_id IS NOT DISTINCT FROM d.pu_location_id
   AND p.pickup_hour = d.pickup_hour - INTERVAL 1 HOUR
LEFT JOIN demand_dataset e
    ON e.pu_location_id IS NOT DISTINCT FROM d.pu_location_id
   AND e.hour_of_day = d.hour_of_day AND e.pickup_hour < d.pickup_hour
GROUP BY 1, 2, 3
