SELECT observation_timestamp, temp, rhum, prcp, coco, humidity
FROM silver_weather
QUALIFY date_diff('hour', observation_timestamp, max(observation_timestamp) OVER ()) < 24
