-- One row per field of every upload; line 1 is the header.
WITH texts AS (
    SELECT file_id, field_sep,
           [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line <> ''] AS lines
    FROM air_csv_files
), lines AS (
    SELECT file_id, field_sep, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM texts
), split AS (
    SELECT file_id, line_no,
           CASE field_sep
               WHEN ',' THEN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
               WHEN ';' THEN regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1)
               WHEN '|' THEN regexp_extract_all('|' || line, '\|("(?:[^"]|"")*"|[^|]*)', 1)
           END AS fields
    FROM lines
)
SELECT file_id, line_no, place,
       if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS text
FROM (SELECT *, generate_subscripts(fields, 1) AS place, unnest(fields) AS field FROM split)
