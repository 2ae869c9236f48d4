WITH top_five AS (
    SELECT sum(quantity) AS units
    FROM retail_sales
    GROUP BY region, product_id, product_name
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY units DESC NULLS LAST) <= 5
), outputs (output, row_count, units) AS (
    SELECT 'input', count(*), sum(quantity) FROM retail_sales
    UNION ALL SELECT 'summary', count(DISTINCT [category, region]), sum(quantity) FROM retail_sales
    UNION ALL SELECT 'regions', count(DISTINCT [region]), sum(quantity) FROM retail_sales
    UNION ALL SELECT 'top_five', count(*), sum(units) FROM top_five
)
SELECT output, row_count, units::BIGINT AS units FROM outputs
