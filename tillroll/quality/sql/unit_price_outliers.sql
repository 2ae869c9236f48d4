SELECT sale_id, product_id, region, quantity, total_amount, total_amount / quantity AS unit_price,
       median(total_amount / quantity) OVER product AS median_price,
       count(*) OVER product AS product_rows
FROM retail_sales
WHERE product_id <> '' AND quantity > 0 AND total_amount > 0 AND isfinite(total_amount)
WINDOW product AS (PARTITION BY product_id)
QUALIFY product_rows >= 5 AND (unit_price > 10 * median_price OR unit_price < median_price / 10)
