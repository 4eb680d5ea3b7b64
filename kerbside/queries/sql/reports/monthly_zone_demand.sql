SELECT make_timestamp(year, month, 1, 0, 0, 0) AS trip_month, pickup_zone, count(*) AS monthly_demand
FROM gold_integrated_trips
GROUP BY ALL
