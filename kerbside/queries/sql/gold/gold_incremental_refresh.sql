SELECT *, 100 * year + month IN (SELECT 100 * year + month FROM affected_months) AS refreshed
FROM stream_gold_trips
