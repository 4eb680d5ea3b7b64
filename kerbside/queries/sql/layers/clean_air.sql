SELECT line_id, batch_no,
       nullif(nullif(nullif(nullif(
           trim(COLUMNS(* EXCLUDE (line_id, batch_no, source_file)), ' '), ''), 'NA'), 'N/A'), 'NULL')
FROM air_quality
