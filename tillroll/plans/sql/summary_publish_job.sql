WITH items AS (
    SELECT coalesce(nullif(category, ''), 'UNKNOWN_CATEGORY') AS category,
           coalesce(nullif(sale_region, ''), 'UNKNOWN_REGION') AS region,
           sum(sale_amount) AS sales,
           avg(100 * profit / if(sale_amount = 0, 1, sale_amount)) AS mean_margin,
           sum(quantity_sold)::BIGINT AS total_quantity
    FROM till_sales
    GROUP BY 1, 2
)
SELECT category, region, if(isfinite(sales), sales, NULL) AS total_sales,
       if(isfinite(mean_margin), mean_margin, NULL) AS avg_profit_margin, total_quantity,
       NULL::VARCHAR AS remark
FROM items
UNION ALL
SELECT category, region, total_sales::DOUBLE, avg_profit_margin::DOUBLE, total_quantity, remark
FROM summary_store ANTI JOIN items USING (category, region)
