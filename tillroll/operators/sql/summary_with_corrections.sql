WITH current_sales AS (
    SELECT * FROM retail_sales
    QUALIFY sale_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY sale_id
        ORDER BY loaded_at DESC, quantity DESC, total_amount DESC, profit_margin DESC, sold_at DESC,
                 region DESC, category DESC, product_id DESC, product_name DESC)
)
SELECT category, region, count(*) AS row_count, sum(total_amount) AS total_sales,
       sum(quantity)::BIGINT AS total_quantity, avg(profit_margin) AS avg_profit_margin
FROM current_sales
GROUP BY category, region
