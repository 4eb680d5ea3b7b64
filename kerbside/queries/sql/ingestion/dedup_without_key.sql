SELECT * EXCLUDE (line_id, batch_no), count(*) AS copies FROM clean_air GROUP BY ALL
