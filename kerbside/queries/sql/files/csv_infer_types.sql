WITH kinds AS (
    SELECT column_name,
           CASE WHEN text IS NULL THEN NULL
                WHEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INTEGER) IS NOT NULL
                    THEN 'int'
                WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double'
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL
                    THEN 'date'
                ELSE 'text' END AS kind
    FROM clean_upload_lines
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_id, line_no))))
)
SELECT column_name,
       CASE WHEN bool_and(kind = 'int') THEN 'int'
            WHEN bool_and(kind IN ('int', 'double')) THEN 'double'
            WHEN bool_and(kind = 'date') THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (kind IS NULL) AS null_values,
       count(*) FILTER (kind = 'int') AS int_values,
       count(*) FILTER (kind = 'double') AS double_values,
       count(*) FILTER (kind = 'date') AS date_values,
       count(*) FILTER (kind = 'text') AS text_values
FROM kinds
GROUP BY column_name
