WITH ranked AS (
    SELECT sale_region, product_id, item_name, sum(quantity_sold)::BIGINT AS units_sold,
           sum(sale_amount) AS revenue,
           row_number() OVER (PARTITION BY sale_region ORDER BY units_sold DESC NULLS LAST,
                              product_id NULLS FIRST, item_name NULLS FIRST)::INT AS rank
    FROM till_sales
    GROUP BY sale_region, product_id, item_name
    QUALIFY rank <= 5
), items AS (
    SELECT DISTINCT ON (1, 2) coalesce(nullif(sale_region, ''), 'UNKNOWN_REGION') AS region,
           coalesce(nullif(product_id, ''), 'UNKNOWN_PRODUCT') AS product_id,
           item_name AS product_name, units_sold,
           if(isfinite(revenue), revenue, NULL) AS total_revenue, rank
    FROM ranked
    ORDER BY rank, sale_region NULLS FIRST
)
SELECT *, NULL::VARCHAR AS remark FROM items
UNION ALL
SELECT region, product_id, product_name, units_sold, total_revenue::DOUBLE, rank, remark
FROM top_five_store ANTI JOIN items USING (region, product_id)
