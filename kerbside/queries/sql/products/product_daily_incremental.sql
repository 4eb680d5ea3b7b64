SELECT *, 100 * year + month IN (SELECT 100 * year + month FROM trips_insert_only_merge) AS refreshed
FROM product_daily_mobility
