SELECT * EXCLUDE scope FROM weather_variation_by_scope WHERE scope = 'all'
