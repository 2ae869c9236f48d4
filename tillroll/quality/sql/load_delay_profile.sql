SELECT region,
       CASE WHEN sold_at IS NULL THEN 'no_sale_time'
            WHEN loaded_at < sold_at THEN 'clock_ahead'
            WHEN loaded_at <= sold_at + INTERVAL 1 DAY THEN 'within_a_day'
            WHEN loaded_at <= sold_at + INTERVAL 3 DAY THEN 'within_three_days'
            WHEN loaded_at <= sold_at + INTERVAL 30 DAY THEN 'within_a_month'
            ELSE 'later' END AS delay,
       count(*) AS row_count, sum(total_amount) FILTER (isfinite(total_amount)) AS total_sales
FROM retail_sales
GROUP BY ALL
