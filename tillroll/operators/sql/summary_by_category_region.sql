SELECT category, region, sum(total_amount) AS total_sales,
       avg(profit_margin) AS avg_profit_margin, sum(quantity)::BIGINT AS total_quantity
FROM retail_sales
GROUP BY category, region
