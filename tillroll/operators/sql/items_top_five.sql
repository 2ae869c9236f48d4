WITH ranked AS (
    SELECT region AS sold_in, product_id AS id, product_name, sum(quantity)::BIGINT AS units_sold,
           sum(total_amount) AS revenue,
           row_number() OVER (PARTITION BY region ORDER BY units_sold DESC NULLS LAST,
                              product_id NULLS FIRST, product_name NULLS FIRST)::INT AS rank
    FROM retail_sales
    GROUP BY region, product_id, product_name
    QUALIFY rank <= 5
), items AS (
    SELECT DISTINCT ON (1, 2) coalesce(nullif(sold_in, ''), 'UNKNOWN_REGION') AS region,
           coalesce(nullif(id, ''), 'UNKNOWN_PRODUCT') AS product_id, product_name, units_sold,
           if(isfinite(revenue), revenue, NULL) AS total_revenue, rank
    FROM ranked
    ORDER BY rank, sold_in NULLS FIRST
)
SELECT *, ['product_id'] || if(product_name IS NULL, [], ['product_name']) || ['rank', 'region']
          || if(total_revenue IS NULL, [], ['total_revenue'])
          || if(units_sold IS NULL, [], ['units_sold']) AS attributes
FROM items
