WITH RECURSIVE ranked AS (
    SELECT date_trunc('month', sold_at)::DATE AS sale_month, region, product_id,
           sum(quantity)::BIGINT AS units_sold,
           row_number() OVER (PARTITION BY sale_month, region
                              ORDER BY units_sold DESC, product_id)::INT AS rank
    FROM retail_sales
    WHERE sold_at IS NOT NULL AND quantity IS NOT NULL AND product_id <> ''
    GROUP BY 1, 2, 3
), runs AS (
    SELECT sale_month, region, product_id, 1 AS months FROM ranked WHERE rank <= 5
    UNION ALL
    SELECT later.sale_month, later.region, later.product_id, months + 1
    FROM runs JOIN ranked later ON later.sale_month = runs.sale_month + INTERVAL 1 MONTH
        AND later.region IS NOT DISTINCT FROM runs.region AND later.product_id = runs.product_id
    WHERE later.rank <= 5
)
SELECT now.sale_month, now.region, now.rank, now.product_id, now.units_sold,
       earlier.rank AS prior_rank, max(months) AS months_in_top_five
FROM ranked now
JOIN runs ON runs.sale_month = now.sale_month AND runs.region IS NOT DISTINCT FROM now.region
    AND runs.product_id = now.product_id
LEFT JOIN ranked earlier ON earlier.sale_month = now.sale_month - INTERVAL 1 MONTH
    AND earlier.region IS NOT DISTINCT FROM now.region AND earlier.product_id = now.product_id
GROUP BY ALL
