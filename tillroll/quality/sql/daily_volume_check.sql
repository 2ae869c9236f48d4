WITH days AS (
    SELECT region, if(loaded_at > sold_at + INTERVAL 366 DAY, loaded_at, sold_at)::DATE AS sale_day,
           count(*) AS n
    FROM retail_sales
    WHERE sold_at IS NOT NULL
    GROUP BY ALL
), expected_days AS (
    SELECT DISTINCT region, sale_day + unnest([0, 7, 14, 21, 28]) AS sale_day, first_day
    FROM (SELECT *, min(sale_day) OVER (PARTITION BY region) AS first_day FROM days)
), compared AS (
    SELECT e.region, e.sale_day, nullif(least((e.sale_day - first_day) // 7, 4), 0) AS weeks,
           coalesce(sum(n) FILTER (d.sale_day = e.sale_day), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (d.sale_day < e.sale_day), 0) AS earlier_rows
    FROM expected_days e
    JOIN days d ON d.region IS NOT DISTINCT FROM e.region
               AND isodow(d.sale_day) = isodow(e.sale_day)
               AND d.sale_day BETWEEN e.sale_day - 28 AND e.sale_day
    WHERE e.sale_day <= (SELECT max(sale_day) FROM days)
    GROUP BY 1, 2, 3
)
SELECT region, sale_day, row_count, earlier_rows / weeks AS usual_rows,
       CASE WHEN weeks IS NULL THEN 'no_history'
            WHEN abs(row_count - usual_rows) / sqrt((usual_rows + 1) * (1 + 1 / weeks)) <= 4 THEN 'usual'
            WHEN row_count < usual_rows THEN 'low'
            ELSE 'high' END AS status
FROM compared
