SELECT day, avg_fare, row_number() OVER (ORDER BY avg_fare DESC NULLS LAST, day)::INTEGER AS day_rank
FROM product_daily_mobility
QUALIFY day_rank <= 10
