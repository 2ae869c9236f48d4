SELECT sale_id, sale_region AS region, category, product_id, item_name AS product_name,
       sale_amount AS total_amount, quantity_sold AS quantity,
       profit / if(sale_amount = 0, 1, sale_amount) * 100 AS profit_margin
FROM till_sales
