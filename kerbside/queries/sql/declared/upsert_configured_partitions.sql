WITH earlier AS (
    SELECT key, state_code, qualifier FROM valid_air WHERE batch_no <= 3
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY batch_no DESC, line_id DESC) = 1
), paired AS (
    SELECT n.state_code, o.qualifier AS came_from, n.qualifier AS went_to, o.key IS NULL AS is_new,
           NOT is_new AND came_from IS DISTINCT FROM went_to AS moved
    FROM silver_air n LEFT JOIN earlier o ON n.key = o.key
), sides AS (
    SELECT *, came_from AS qualifier, false AS is_after FROM paired WHERE NOT is_new
    UNION ALL
    SELECT *, went_to, true FROM paired
)
SELECT state_code, qualifier, count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (is_new) AS inserted_rows, count(*) FILTER (moved AND is_after) AS moved_in,
       count(*) FILTER (moved AND NOT is_after) AS moved_out, count(*) FILTER (is_after) AS rows_after
FROM sides
GROUP BY 1, 2
