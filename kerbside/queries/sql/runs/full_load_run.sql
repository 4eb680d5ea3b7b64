WITH sizes AS (
    SELECT dataset_name, count(valid) AS bronze, count(*) FILTER (NOT valid) AS rejected,
           count(DISTINCT key) AS silver
    FROM dataset_names LEFT JOIN delivered_rows USING (dataset_name)
    GROUP BY dataset_name
)
SELECT name AS layer, dataset_name AS table_name, value AS row_count
FROM (UNPIVOT sizes ON bronze, rejected, silver)
UNION ALL SELECT 'gold', 'integrated_taxi_trips', count(*) FROM gold_integrated_trips
UNION ALL SELECT 'product', product, row_count FROM refresh_data_products
