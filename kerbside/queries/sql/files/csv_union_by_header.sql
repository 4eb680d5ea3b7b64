SELECT * EXCLUDE line_no FROM upload_lines
