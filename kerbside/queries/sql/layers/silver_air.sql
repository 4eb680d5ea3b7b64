SELECT * FROM valid_air
QUALIFY row_number() OVER (PARTITION BY key ORDER BY batch_no DESC, line_id DESC) = 1
