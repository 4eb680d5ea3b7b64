WITH latest AS (
    SELECT * EXCLUDE (line_id, batch_no), batch_no > 3 AS delivered FROM valid_air
    QUALIFY row_number() OVER (PARTITION BY key, batch_no > 3 ORDER BY batch_no DESC, line_id DESC) = 1
), earlier AS (SELECT * EXCLUDE delivered FROM latest WHERE NOT delivered),
later AS (SELECT * EXCLUDE delivered FROM latest WHERE delivered)
SELECT later.state_code, later.county_code, later.site_num, later.parameter_code, later.poc,
       later.date_local, later.time_local,
       CASE WHEN earlier.poc IS NULL THEN 'inserted'
            WHEN earlier IS NOT DISTINCT FROM later THEN 'unchanged'
            ELSE 'updated' END AS change_type,
       earlier.sample_measurement AS old_measurement,
       later.sample_measurement AS new_measurement,
       later.aqi AS new_aqi
FROM later LEFT JOIN earlier ON earlier.key = later.key
