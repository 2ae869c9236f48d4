WITH months AS (
    SELECT date_trunc('month', sold_at)::DATE AS sale_month, category, region,
           sum(total_amount) FILTER (isfinite(total_amount)) AS total_sales,
           avg(profit_margin) FILTER (isfinite(profit_margin)) AS avg_profit_margin,
           sum(quantity)::BIGINT AS total_quantity
    FROM retail_sales
    WHERE sold_at IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, m.total_sales AS prior_month_sales, y.total_sales AS prior_year_sales,
       if(m.total_sales >= 0.005, now.total_sales / m.total_sales, NULL) AS month_ratio,
       if(y.total_sales >= 0.005, now.total_sales / y.total_sales, NULL) AS year_ratio
FROM months now
LEFT JOIN months m ON m.sale_month = now.sale_month - INTERVAL 1 MONTH
    AND m.category IS NOT DISTINCT FROM now.category AND m.region IS NOT DISTINCT FROM now.region
LEFT JOIN months y ON y.sale_month = now.sale_month - INTERVAL 12 MONTH
    AND y.category IS NOT DISTINCT FROM now.category AND y.region IS NOT DISTINCT FROM now.region
