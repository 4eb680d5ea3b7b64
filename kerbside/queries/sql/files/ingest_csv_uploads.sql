WITH readable AS (
    SELECT file_id, line_no,
           bool_and(CASE
               WHEN name IN ('poc', 'aqi')
                   THEN try_cast(regexp_extract(value, '^([+-]?\d+)(\.\d*)?$', 1) AS INTEGER) IS NOT NULL
               WHEN name IN ('latitude', 'longitude', 'sample_measurement', 'mdl', 'uncertainty')
                   THEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               WHEN name LIKE 'date%'
                   THEN try_cast(regexp_extract(value, '^\d{4}-\d\d-\d\d$') AS DATE) IS NOT NULL
               WHEN name = 'time_local' THEN regexp_full_match(value, '([01]\d|2[0-3]):[0-5]\d')
               ELSE true END) AS all_readable
    FROM (UNPIVOT (FROM clean_upload_lines) ON COLUMNS(* EXCLUDE (file_id, line_no)))
    GROUP BY ALL
), keyed AS (
    SELECT file_id,
           CASE WHEN all_readable THEN state_code || chr(10) || county_code || chr(10) || site_num
               || chr(10) || parameter_code || chr(10) || try_cast(split_part(poc, '.', 1) AS INTEGER)
               || chr(10) || date_local || time_local END AS key
    FROM clean_upload_lines LEFT JOIN readable USING (file_id, line_no)
), dated AS (
    SELECT *, min(file_id) OVER (PARTITION BY key) AS first_file
    FROM keyed
    WHERE file_id IN (SELECT file_id FROM csv_header_check WHERE accepted)
)
SELECT file_id, if(accepted, 'success', 'failed') AS status,
       count(first_file) AS processed_records,
       count(first_file) - count(key) AS rejected_records,
       count(key) - count(DISTINCT key) AS duplicate_records,
       count(DISTINCT key) FILTER (file_id = first_file) AS inserted_records,
       count(DISTINCT key) FILTER (file_id > first_file) AS updated_records
FROM csv_header_check LEFT JOIN dated USING (file_id)
GROUP BY file_id, accepted
