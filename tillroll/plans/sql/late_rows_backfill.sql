SELECT sold_at::DATE AS sale_day, region, count(*) AS row_count,
       count(*) FILTER (loaded_at >= TIMESTAMP '2024-12-01') AS added_rows,
       sum(total_amount) FILTER (isfinite(total_amount)) AS total_sales,
       sum(quantity)::BIGINT AS total_quantity,
       CASE added_rows WHEN 0 THEN 'kept' WHEN row_count THEN 'new' ELSE 'revised' END AS status
FROM retail_sales
GROUP BY 1, 2
