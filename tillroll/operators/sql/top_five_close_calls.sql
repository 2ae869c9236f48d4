WITH ranked AS (
    SELECT region, product_id, product_name, sum(quantity)::BIGINT AS units_sold,
           row_number() OVER (
               PARTITION BY region
               ORDER BY sum(quantity) DESC NULLS LAST, product_id NULLS FIRST, product_name NULLS FIRST
           ) AS rank
    FROM retail_sales
    GROUP BY region, product_id, product_name
)
SELECT fifth.region, fifth.product_id AS last_in, fifth.product_name AS last_in_name,
       sixth.product_id AS first_out, sixth.product_name AS first_out_name,
       fifth.units_sold - sixth.units_sold AS lead,
       fifth.units_sold IS NOT DISTINCT FROM sixth.units_sold AS is_tie
FROM ranked fifth JOIN ranked sixth ON fifth.region IS NOT DISTINCT FROM sixth.region
WHERE fifth.rank = 5 AND sixth.rank = 6
