WITH summary AS (
    SELECT category, region, sum(quantity) AS units FROM retail_sales GROUP BY ALL
), top_five AS (
    SELECT region, product_id, sum(quantity) AS units,
           row_number() OVER (PARTITION BY region ORDER BY sum(quantity) DESC NULLS LAST,
                              product_id NULLS FIRST, product_name NULLS FIRST) AS rank
    FROM retail_sales
    GROUP BY region, product_id, product_name
    QUALIFY rank <= 5
), summary_items AS (
    SELECT coalesce(nullif(category, ''), 'UNKNOWN_CATEGORY') AS category,
           coalesce(nullif(region, ''), 'UNKNOWN_REGION') AS region, sum(units) AS units
    FROM summary
    GROUP BY 1, 2
), top_items AS (
    SELECT DISTINCT ON (1, 2) coalesce(nullif(t.region, ''), 'UNKNOWN_REGION') AS region,
           coalesce(nullif(t.product_id, ''), 'UNKNOWN_PRODUCT') AS product_id, units
    FROM top_five t
    ORDER BY rank, t.region NULLS FIRST
), outputs (output, row_count, units) AS (
    SELECT 'input', count(*), sum(quantity) FROM retail_sales
    UNION ALL SELECT 'summary', count(*), sum(units) FROM summary
    UNION ALL SELECT 'regions', count(DISTINCT [region]), sum(units) FROM summary
    UNION ALL SELECT 'top_five', count(*), sum(units) FROM top_five
    UNION ALL SELECT 'summary_store', count(*), sum(units) FROM (
        SELECT units FROM summary_items
        UNION ALL
        SELECT total_quantity FROM summary_store ANTI JOIN summary_items USING (category, region))
    UNION ALL SELECT 'top_five_store', count(*), sum(units) FROM (
        SELECT units FROM top_items
        UNION ALL
        SELECT units_sold FROM top_five_store ANTI JOIN top_items USING (region, product_id))
    UNION ALL SELECT 'total_sales_by_category', count(DISTINCT [category]), NULL FROM summary
    UNION ALL SELECT 'total_quantity_by_region', count(DISTINCT [region]), NULL FROM summary
    UNION ALL SELECT 'avg_profit_margin_by_category', count(DISTINCT category), NULL FROM summary
    UNION ALL SELECT 'heatmap_region_category', count(DISTINCT region), NULL FROM summary
              WHERE category IS NOT NULL
)
SELECT output, row_count, units::BIGINT AS units FROM outputs
