SELECT product_id, product_name, count(*) OVER (PARTITION BY product_id) AS name_count,
       count(*) AS row_count, sum(quantity)::BIGINT AS units_sold, min(sold_at) AS first_sold,
       max(sold_at) AS last_sold,
       row_number() OVER (PARTITION BY product_id
                          ORDER BY max(sold_at) DESC NULLS LAST, product_name) = 1 AS is_current
FROM retail_sales
WHERE product_id <> '' AND product_name <> ''
GROUP BY product_id, product_name
QUALIFY name_count > 1
