WITH items AS (
    SELECT coalesce(nullif(category, ''), 'UNKNOWN_CATEGORY') AS category,
           coalesce(nullif(region, ''), 'UNKNOWN_REGION') AS region,
           sum(total_amount) AS sales, avg(profit_margin) AS margin, sum(quantity)::BIGINT AS units
    FROM retail_sales
    GROUP BY 1, 2
)
SELECT category, region,
       CASE WHEN old.region IS NULL THEN 'add' WHEN items.region IS NULL THEN 'stale'
            ELSE 'replace' END AS action,
       total_sales::DOUBLE AS old_sales, if(isfinite(sales), sales, NULL) AS new_sales,
       avg_profit_margin::DOUBLE AS old_margin, if(isfinite(margin), margin, NULL) AS new_margin,
       total_quantity AS old_quantity, units AS new_quantity
FROM items FULL JOIN summary_store old USING (category, region)
