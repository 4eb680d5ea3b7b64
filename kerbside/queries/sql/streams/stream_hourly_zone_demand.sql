SELECT pickup_hour, pu_location_id, taxi_demand FROM demand_dataset
