SELECT observation_timestamp, year, month, day, hour, temp, temp_source, rhum, rhum_source,
       prcp, prcp_source, snwd, snwd_source, wdir, wdir_source, wspd, wspd_source,
       wpgt, wpgt_source, pres, pres_source, cldc, cldc_source, coco, coco_source, humidity
FROM silver_weather
