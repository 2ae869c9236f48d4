WITH results (store, raw_region, item_key, units) AS (
    SELECT 'summary', region, coalesce(nullif(category, ''), 'UNKNOWN_CATEGORY'), sum(quantity)
    FROM retail_sales
    GROUP BY region, category
    UNION ALL
    SELECT 'top_five', region, coalesce(nullif(product_id, ''), 'UNKNOWN_PRODUCT'), sum(quantity)
    FROM retail_sales
    GROUP BY region, product_id, product_name
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY sum(quantity) DESC NULLS LAST,
                               product_id NULLS FIRST, product_name NULLS FIRST) <= 5
)
SELECT store, coalesce(nullif(raw_region, ''), 'UNKNOWN_REGION') AS region, item_key,
       count(*) AS result_rows, sum(units)::BIGINT AS units
FROM results
GROUP BY ALL
HAVING count(*) > 1
