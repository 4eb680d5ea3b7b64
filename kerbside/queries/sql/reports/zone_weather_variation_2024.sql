SELECT * EXCLUDE scope FROM weather_variation_by_scope WHERE scope = '2024' AND zone_rank <= 20
