WITH RECURSIVE products AS (
    SELECT product_id, sum(quantity) AS units FROM retail_sales WHERE product_id <> '' GROUP BY ALL
), uses AS (
    SELECT DISTINCT product_id, product_name FROM retail_sales
    WHERE product_id <> '' AND product_name <> ''
), reach (product_id, reached) AS (
    SELECT product_id, product_id FROM products
    UNION
    SELECT reach.product_id, other.product_id
    FROM reach
    JOIN uses own ON own.product_id = reach.reached
    JOIN uses other ON other.product_name = own.product_name
), grouped AS (
    SELECT product_id, min(reached) AS group_id FROM reach GROUP BY product_id
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       sum(units) OVER (PARTITION BY group_id)::BIGINT AS group_units
FROM grouped JOIN products USING (product_id)
