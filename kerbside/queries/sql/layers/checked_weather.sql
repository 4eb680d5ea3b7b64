WITH lost AS (
    SELECT line_id,
           string_agg(name, ',' ORDER BY strpos(
               'year month day hour temp rhum prcp snwd wdir wspd wpgt pres cldc coco humidity', name
           )) AS names
    FROM (UNPIVOT (FROM clean_weather) ON COLUMNS(* EXCLUDE (line_id, batch_no)))
    ANTI JOIN (UNPIVOT (SELECT line_id, COLUMNS(* EXCLUDE line_id)::VARCHAR FROM typed_weather)
               ON COLUMNS(* EXCLUDE line_id)) USING (line_id, name)
    GROUP BY line_id
)
SELECT * EXCLUDE names,
       CASE WHEN year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23
            THEN try(make_date(year, month, day))::TIMESTAMP + to_hours(hour)
       END AS observation_timestamp,
       coalesce(names, '') AS unreadable_columns,
       concat_ws(',',
           CASE WHEN names IS NOT NULL THEN 'bad_type' END,
           CASE WHEN year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL THEN 'null_key' END,
           CASE WHEN observation_timestamp IS NULL THEN 'bad_timestamp' END,
           CASE WHEN rhum NOT BETWEEN 0 AND 100 THEN 'rhum_range' END,
           CASE WHEN prcp < 0 THEN 'prcp_range' END,
           CASE WHEN snwd < 0 THEN 'snwd_range' END) AS reject_reasons
FROM typed_weather LEFT JOIN lost USING (line_id)
