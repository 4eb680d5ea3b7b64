WITH pairs AS (
    SELECT coalesce(g.pickup_hour, r.pickup_hour) AS hour, g, r,
           g.taxi_demand IS NOT NULL AND r.taxi_demand IS NOT NULL AS paired
    FROM demand_dataset g
    FULL JOIN demand_dataset_from_raw r
      ON g.pickup_hour = r.pickup_hour AND g.pu_location_id IS NOT DISTINCT FROM r.pu_location_id
)
SELECT year(hour)::INTEGER AS year, month(hour)::INTEGER AS month,
       count(g.taxi_demand) AS gold_rows, count(r.taxi_demand) AS raw_rows,
       coalesce(sum(g.taxi_demand), 0)::BIGINT AS gold_demand,
       coalesce(sum(r.taxi_demand), 0)::BIGINT AS raw_demand,
       count(*) FILTER (g.taxi_demand <> r.taxi_demand) AS demand_differs,
       count(*) FILTER (paired AND g.pickup_zone IS DISTINCT FROM r.pickup_zone) AS zone_differs,
       count(*) FILTER (paired AND (g.temp, g.rhum, g.prcp) IS DISTINCT FROM (r.temp, r.rhum, r.prcp))
           AS weather_differs,
       count(*) FILTER (paired AND coalesce(
           abs(g.air_quality_measurement - r.air_quality_measurement) > 0.000001,
           g.air_quality_measurement IS DISTINCT FROM r.air_quality_measurement)) AS air_differs
FROM pairs
GROUP BY ALL
