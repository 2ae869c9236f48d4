WITH cells AS (
    SELECT category, region, sum(total_amount) AS sales, avg(profit_margin) AS margin
    FROM retail_sales
    GROUP BY ALL
), bars (chart, key, height, direction) AS (
    SELECT 'total_sales_by_category', category, sum(total_amount), -1
    FROM retail_sales GROUP BY category
    UNION ALL
    SELECT 'avg_profit_margin_by_category', category, avg(margin) FILTER (NOT isnan(margin)), -1
    FROM cells WHERE category IS NOT NULL GROUP BY category
    UNION ALL
    SELECT 'total_quantity_by_region', region, sum(quantity)::DOUBLE, 1
    FROM retail_sales GROUP BY region
), points AS (
    SELECT chart, coalesce(key, 'None') AS label, if(isnan(height), NULL, height) AS value, direction
    FROM bars
), keyed AS (
    SELECT * FROM cells WHERE category IS NOT NULL AND region IS NOT NULL
), grid AS (
    SELECT region, unnest((SELECT list(DISTINCT category) FROM keyed)) AS category
    FROM (SELECT DISTINCT region FROM keyed)
)
SELECT chart,
       row_number() OVER (PARTITION BY chart
                          ORDER BY round(value, 6) * direction NULLS LAST, label)::INT AS pos,
       label, NULL::VARCHAR AS series, value
FROM points
UNION ALL
SELECT 'heatmap_region_category', row_number() OVER (ORDER BY region, category)::INT, region,
       category, if(sales IS NULL OR isnan(sales), 0, sales)
FROM grid LEFT JOIN keyed USING (region, category)
