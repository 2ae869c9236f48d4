WITH RECURSIVE products AS (
    SELECT DISTINCT product_id FROM retail_sales WHERE product_id <> ''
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
SELECT region,
       row_number() OVER (PARTITION BY region
                          ORDER BY sum(quantity) DESC NULLS LAST, group_id)::INT AS rank,
       group_id, sum(quantity)::BIGINT AS units_sold
FROM retail_sales JOIN grouped USING (product_id)
GROUP BY region, group_id
QUALIFY rank <= 5
