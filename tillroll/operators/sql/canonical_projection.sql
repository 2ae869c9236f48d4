SELECT region, category, product_id, product_name, total_amount, quantity, profit_margin
FROM retail_sales
