SELECT file_id, line_no,
       nullif(nullif(nullif(nullif(
           trim(COLUMNS(* EXCLUDE (file_id, line_no)), ' '), ''), 'NA'), 'N/A'), 'NULL')
FROM upload_lines
