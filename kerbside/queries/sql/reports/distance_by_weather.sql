SELECT coco, mean_trip_distance AS avg_trip_distance FROM trip_means WHERE grouped_by = 'weather'
