WITH cleaned AS (
    SELECT request_id, nullif(nullif(nullif(nullif(
        trim(COLUMNS(['pickup_zone', 'pickup_borough']), ' '), ''), 'NA'), 'N/A'), 'NULL')
    FROM demand_requests
), screened AS (
    SELECT *, concat_ws(',',
        CASE WHEN r.pickup_zone IS NOT NULL AND NOT EXISTS (
            FROM gold_integrated_trips g WHERE g.pickup_zone = r.pickup_zone) THEN 'pickup_zone' END,
        CASE WHEN r.pickup_borough IS NOT NULL AND NOT EXISTS (
            FROM taxi_zones z WHERE z.borough = r.pickup_borough) THEN 'pickup_borough' END
    ) AS unknown_columns
    FROM cleaned r
)
SELECT request_id, pickup_zone, pickup_borough, unknown_columns = '' AS accepted, unknown_columns
FROM screened
