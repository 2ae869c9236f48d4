WITH totals AS (
    SELECT sold_at::DATE AS sale_day, category, region, sum(total_amount) AS total_sales
    FROM retail_sales
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY sale_day DESC NULLS LAST, category NULLS FIRST,
                          region NULLS FIRST)::INT AS pos,
       *, count(*) OVER () AS total_rows, count(*) OVER () > 20000 AS truncated
FROM totals
QUALIFY pos <= 20000
