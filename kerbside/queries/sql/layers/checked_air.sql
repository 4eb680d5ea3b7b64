WITH lost AS (
    SELECT line_id,
           string_agg(name, ',' ORDER BY strpos(
               'poc latitude longitude date_local date_gmt sample_measurement mdl uncertainty '
               || 'date_of_last_change aqi', name
           )) AS names
    FROM (UNPIVOT (FROM clean_air) ON COLUMNS(* EXCLUDE (line_id, batch_no)))
    ANTI JOIN (UNPIVOT (SELECT line_id, COLUMNS(* EXCLUDE line_id)::VARCHAR FROM typed_air)
               ON COLUMNS(* EXCLUDE line_id)) USING (line_id, name)
    GROUP BY line_id
)
SELECT * EXCLUDE names,
       CASE WHEN regexp_full_match(time_local, '([01]\d|2[0-3]):[0-5]\d')
            THEN date_local + try_cast(time_local AS TIME)
       END AS observation_timestamp,
       coalesce(names, '') AS unreadable_columns,
       concat_ws(',',
           CASE WHEN names IS NOT NULL THEN 'bad_type' END,
           CASE WHEN (state_code || county_code || site_num || parameter_code || poc || date_local
                      || time_local) IS NULL THEN 'null_key' END,
           CASE WHEN observation_timestamp IS NULL THEN 'bad_timestamp' END) AS reject_reasons
FROM typed_air LEFT JOIN lost USING (line_id)
