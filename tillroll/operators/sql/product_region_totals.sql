SELECT region, product_id, product_name, sum(quantity)::BIGINT AS units_sold,
       sum(total_amount) AS total_revenue
FROM retail_sales
GROUP BY region, product_id, product_name
