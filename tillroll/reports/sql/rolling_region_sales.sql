WITH days AS (
    SELECT region, sold_at::DATE AS sale_day, sum(total_amount) AS day_sales
    FROM retail_sales
    WHERE sold_at IS NOT NULL AND isfinite(total_amount)
    GROUP BY ALL
)
SELECT *,
       sum(day_sales) OVER (PARTITION BY region ORDER BY sale_day RANGE INTERVAL 6 DAY PRECEDING) AS sales_7d,
       sum(day_sales) OVER (PARTITION BY region ORDER BY sale_day RANGE INTERVAL 27 DAY PRECEDING) AS sales_28d,
       sum(day_sales) OVER (PARTITION BY region, year(sale_day) ORDER BY sale_day) AS sales_ytd
FROM days
