WITH revenues AS (
    SELECT product_id, round(sum(total_amount), 2)::DECIMAL(28, 2) AS revenue
    FROM retail_sales
    WHERE product_id <> '' AND isfinite(total_amount)
    GROUP BY product_id
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best AS rank, sum(revenue) OVER best AS held,
           sum(revenue) OVER () AS total
    FROM revenues
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue::DOUBLE AS total_revenue, rank,
       held::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (held - revenue) * 100 < total * 80 THEN 'A'
            WHEN (held - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
