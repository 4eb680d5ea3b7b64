SELECT * EXCLUDE (poc, aqi, latitude, longitude, sample_measurement, mdl, uncertainty,
                  date_local, date_gmt, date_of_last_change),
       try_cast(regexp_extract(COLUMNS('^(poc|aqi)$'), '^([+-]?\d+)(\.\d*)?$', 1) AS INTEGER),
       try_cast(regexp_extract(COLUMNS('^(latitude|longitude|sample_measurement|mdl|uncertainty)$'),
                               '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE),
       try_cast(regexp_extract(COLUMNS('^date_'), '^\d{4}-\d\d-\d\d$') AS DATE)
FROM clean_air
