SELECT region, category, sum(total_amount) AS total_sales
FROM retail_sales
GROUP BY region, category
