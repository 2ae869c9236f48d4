SELECT category, region, count(*) AS row_count, sum(total_amount) AS total_sales,
       avg(profit_margin) AS avg_profit_margin, sum(quantity)::BIGINT AS total_quantity,
       max(loaded_at) AS last_loaded_at
FROM retail_sales
GROUP BY category, region
