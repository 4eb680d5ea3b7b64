SELECT * FROM clean_zones
WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY batch_no DESC, line_id DESC) = 1
