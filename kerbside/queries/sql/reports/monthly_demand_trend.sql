WITH quarter AS (
    SELECT make_timestamp(year, t.month, 1, 0, 0, 0) AS month, count(*) AS total_trips
    FROM silver_trips t
    WHERE year = 2024 AND t.month <= 3
    GROUP BY ALL
)
SELECT *, lag(total_trips) OVER (ORDER BY month) AS prev_month_trips,
       total_trips - prev_month_trips AS net_change
FROM quarter
