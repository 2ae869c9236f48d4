SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY sum(quantity) DESC NULLS LAST,
                          product_id NULLS FIRST, product_name NULLS FIRST)::INT AS rank,
       product_id, product_name, sum(quantity)::BIGINT AS units_sold,
       sum(total_amount) AS total_revenue
FROM retail_sales
GROUP BY region, product_id, product_name
QUALIFY rank <= 5
