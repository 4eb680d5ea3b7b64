SELECT line_id, batch_no, COLUMNS('_source$'),
       try_cast(regexp_extract(COLUMNS('^(year|month|day|hour|coco)$'),
                               '^([+-]?\d+)(\.\d*)?$', 1) AS INTEGER),
       try_cast(regexp_extract(COLUMNS('^(temp|rhum|prcp|snwd|wdir|wspd|wpgt|pres|cldc|humidity)$'),
                               '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
FROM clean_weather
