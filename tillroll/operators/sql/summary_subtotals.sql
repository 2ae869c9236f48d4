SELECT ['cell', 'category', 'region', 'total'][grouping(category, region) + 1] AS level,
       category, region, count(*) AS row_count,
       sum(total_amount) FILTER (isfinite(total_amount)) AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       avg(profit_margin) FILTER (isfinite(profit_margin)) AS avg_profit_margin
FROM retail_sales
GROUP BY CUBE (category, region)
