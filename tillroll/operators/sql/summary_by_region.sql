SELECT region, sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_sales
FROM retail_sales
GROUP BY region
