SELECT category, region, count(*) AS row_count, sum(total_amount) AS total_sales,
       avg(profit_margin) AS avg_profit_margin, sum(quantity)::BIGINT AS total_quantity
FROM retail_sales
WHERE sold_at >= TIMESTAMP '2024-10-01' AND sold_at < TIMESTAMP '2025-01-01'
GROUP BY category, region
