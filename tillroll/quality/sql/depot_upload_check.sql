WITH days AS (
    SELECT region, loaded_at::DATE AS upload_day, count(*) AS n,
           count(DISTINCT sale_id) + count(*) - count(sale_id) AS different
    FROM depot_sales
    GROUP BY ALL
), calendar AS (
    SELECT region, unnest(generate_series(min(upload_day), (SELECT max(upload_day) FROM days),
                                          INTERVAL 1 DAY))::DATE AS upload_day
    FROM days
    GROUP BY region
), filled AS (
    SELECT c.region, c.upload_day, coalesce(n, 0) AS row_count, coalesce(different, 0) AS sales,
           median(sales) OVER (PARTITION BY c.region, isodow(c.upload_day) ORDER BY c.upload_day
                               ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING) AS usual_sales
    FROM calendar c
    LEFT JOIN days d ON d.region IS NOT DISTINCT FROM c.region AND d.upload_day = c.upload_day
), judged AS (
    SELECT *, usual_sales - sales > 4 * sqrt(usual_sales) AS is_short,
           is_short AND 2 * lead(sales - usual_sales) OVER (PARTITION BY region ORDER BY upload_day)
               > usual_sales - sales AS is_late
    FROM filled
)
SELECT region, upload_day, row_count, sales, usual_sales,
       CASE WHEN row_count - sales >= greatest(sales / 2, 3) THEN 'sent_again'
            WHEN is_late THEN 'late'
            WHEN is_short THEN if(sales = 0, 'lost', 'partial')
            WHEN lag(is_late) OVER (PARTITION BY region ORDER BY upload_day) THEN 'catching_up'
            ELSE 'usual' END AS status
FROM judged
