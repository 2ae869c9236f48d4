WITH products AS (
    SELECT category, region, product_id,
           coalesce(sum(total_amount) FILTER (year(sold_at) = 2023), 0) AS r0,
           coalesce(sum(total_amount) FILTER (year(sold_at) = 2024), 0) AS r1,
           coalesce(sum(quantity) FILTER (year(sold_at) = 2023), 0) AS u0,
           coalesce(sum(quantity) FILTER (year(sold_at) = 2024), 0) AS u1
    FROM retail_sales
    WHERE year(sold_at) IN (2023, 2024) AND quantity > 0 AND total_amount > 0
        AND isfinite(total_amount)
    GROUP BY ALL
)
SELECT category, region, sum(r0) AS base_sales, sum(r1) AS current_sales,
       sum(if(u0 > 0 AND u1 > 0, (u1 - u0) * r0 / u0, 0)) AS volume_effect,
       sum(if(u0 > 0 AND u1 > 0, u1 * (r1 / u1 - r0 / u0), 0)) AS price_effect,
       sum(if(u0 = 0, r1, 0)) AS new_sales, sum(if(u1 = 0, r0, 0)) AS lost_sales
FROM products
GROUP BY category, region
