SELECT name AS feature, value AS label, count(*) AS frequency,
       (row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) - 1)::INTEGER AS label_index
FROM (UNPIVOT (FROM split_demand WHERE split = 'train') ON pickup_zone, pickup_borough)
GROUP BY name, value
