SELECT *, CASE WHEN pickup_hour >= '2024-06-01' THEN 'test'
               WHEN pickup_hour >= '2024-05-01' THEN 'validation'
               ELSE 'train' END AS split
FROM demand_dataset
