WITH marked AS (
    SELECT *, if(isfinite(total_amount), total_amount, NULL) AS amount,
           sale_id IS NULL OR row_number() OVER (
               PARTITION BY sale_id, sold_at, region, category, product_id, product_name, quantity,
                            total_amount, profit_margin) = 1 AS counts
    FROM retail_sales
)
SELECT category, region, count(*) AS row_count, sum(amount) AS total_sales,
       sum(quantity)::BIGINT AS total_quantity, count(*) FILTER (counts) AS net_rows,
       sum(amount) FILTER (counts) AS net_sales, (sum(quantity) FILTER (counts))::BIGINT AS net_quantity
FROM marked
GROUP BY category, region
