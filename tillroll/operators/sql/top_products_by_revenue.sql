WITH totals AS (
    SELECT category, region, product_id, product_name,
           round(sum(total_amount) FILTER (isfinite(total_amount)), 2) AS total_revenue,
           sum(quantity)::BIGINT AS units_sold
    FROM retail_sales
    GROUP BY ALL
)
SELECT category, region,
       row_number() OVER (PARTITION BY category, region ORDER BY total_revenue DESC NULLS LAST,
                          product_id NULLS FIRST, product_name NULLS FIRST)::INT AS rank,
       product_id, product_name, total_revenue, units_sold
FROM totals
QUALIFY rank <= 10
