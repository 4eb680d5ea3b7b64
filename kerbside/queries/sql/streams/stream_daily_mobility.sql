SELECT day, total_trips, avg_trip_distance, avg_fare, avg_passengers FROM product_daily_mobility
