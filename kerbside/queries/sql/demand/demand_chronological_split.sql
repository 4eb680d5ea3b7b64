SELECT pickup_hour, pu_location_id, taxi_demand, split FROM split_demand
