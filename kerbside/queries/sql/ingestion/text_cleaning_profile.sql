WITH cells AS (
    SELECT 'weather' AS dataset_name, column_name, text, unreadable_columns
    FROM (FROM weather UNPIVOT INCLUDE NULLS (
              text FOR column_name IN (COLUMNS(* EXCLUDE (line_id, batch_no, source_file)))))
    JOIN checked_weather USING (line_id)
    UNION ALL
    SELECT 'air_quality', column_name, text, unreadable_columns
    FROM (FROM air_quality UNPIVOT INCLUDE NULLS (
              text FOR column_name IN (COLUMNS(* EXCLUDE (line_id, batch_no, source_file)))))
    JOIN checked_air USING (line_id)
)
SELECT dataset_name, column_name,
       count(*) FILTER (text IS NULL) AS raw_nulls,
       count(*) FILTER (trim(text, ' ') IN ('', 'NA', 'N/A', 'NULL')) AS null_tokens,
       count(*) FILTER (list_contains(string_split(unreadable_columns, ','), column_name)) AS unreadable,
       count(*) - raw_nulls - null_tokens - unreadable AS readable,
       count(*) FILTER (text <> trim(text, ' ')) AS padded
FROM cells
GROUP BY dataset_name, column_name
