SELECT loaded_at, sale_id, region, category, product_id, product_name, total_amount, quantity,
       profit_margin
FROM retail_sales
ORDER BY loaded_at DESC, sale_id NULLS FIRST, region NULLS FIRST, category NULLS FIRST,
         product_id NULLS FIRST, product_name NULLS FIRST, total_amount NULLS FIRST,
         quantity NULLS FIRST, profit_margin NULLS FIRST
LIMIT 10
