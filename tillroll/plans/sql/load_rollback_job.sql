WITH deliveries AS (
    SELECT *, loaded_at >= '2024-06-01' AND loaded_at < '2024-07-01' AS withdrawn,
           row_number() OVER (
               PARTITION BY sale_id
               ORDER BY loaded_at DESC, quantity DESC NULLS LAST, total_amount DESC NULLS LAST,
                        profit_margin DESC NULLS LAST, sold_at DESC NULLS LAST,
                        region DESC NULLS LAST, category DESC NULLS LAST) AS place
    FROM retail_sales
), states AS (
    SELECT *, sale_id IS NULL OR place = 1 AS was_current,
           NOT withdrawn AND (sale_id IS NULL OR place = min(place) OVER (PARTITION BY sale_id, withdrawn))
               AS is_current
    FROM deliveries
), cells AS (
    SELECT coalesce(nullif(category, ''), 'UNKNOWN_CATEGORY') AS category,
           coalesce(nullif(region, ''), 'UNKNOWN_REGION') AS region,
           count(*) FILTER (was_current) AS old_rows, count(*) FILTER (is_current) AS row_count,
           count(*) FILTER (NOT was_current) AS restored_rows,
           sum(total_amount) FILTER (is_current) AS total_sales,
           avg(profit_margin) FILTER (is_current) AS avg_profit_margin,
           (sum(quantity) FILTER (is_current))::BIGINT AS total_quantity
    FROM states
    WHERE was_current OR is_current
    GROUP BY 1, 2
)
SELECT * REPLACE (if(isfinite(total_sales), total_sales, NULL) AS total_sales,
                  if(isfinite(avg_profit_margin), avg_profit_margin, NULL) AS avg_profit_margin)
FROM cells
