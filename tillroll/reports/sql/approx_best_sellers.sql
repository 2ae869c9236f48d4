SELECT region, product_id, sum(quantity)::BIGINT AS estimated_units,
       sum(sum(quantity)) OVER (PARTITION BY region)::BIGINT AS region_units
FROM retail_sales
WHERE quantity > 0 AND product_id <> ''
GROUP BY region, product_id
QUALIFY estimated_units * 100 >= region_units
