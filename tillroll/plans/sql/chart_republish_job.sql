WITH cells AS (
    SELECT category, region, sum(total_amount) AS sales, avg(profit_margin) AS margin
    FROM retail_sales
    GROUP BY ALL
), keyed AS (
    SELECT * FROM cells WHERE category IS NOT NULL AND region IS NOT NULL
), grid AS (
    SELECT region, unnest((SELECT list(DISTINCT category) FROM keyed)) AS category
    FROM (SELECT DISTINCT region FROM keyed)
), points (chart, value) AS (
    SELECT 'total_sales_by_category', sum(total_amount) FROM retail_sales GROUP BY category
    UNION ALL
    SELECT 'avg_profit_margin_by_category', avg(margin) FILTER (NOT isnan(margin))
    FROM cells WHERE category IS NOT NULL GROUP BY category
    UNION ALL
    SELECT 'total_quantity_by_region', sum(quantity)::DOUBLE FROM retail_sales GROUP BY region
    UNION ALL
    SELECT 'heatmap_region_category', if(sales IS NULL OR isnan(sales), 0, sales)
    FROM grid LEFT JOIN keyed USING (region, category)
)
SELECT chart, 'plots/' || chart AS location, count(*) AS points,
       count(*) FILTER (isfinite(value)) AS finite_points,
       sum(value) FILTER (isfinite(value)) AS value_sum
FROM points
GROUP BY chart
