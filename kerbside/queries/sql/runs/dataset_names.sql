SELECT unnest(['taxi_zones', 'weather', 'air_quality', 'taxi_trips']) AS dataset_name
