SELECT category, region, count(*) FILTER (total_amount < 0) AS refund_rows,
       sum(greatest(total_amount, 0)) AS gross_sales, sum(greatest(-total_amount, 0)) AS refunded,
       refunded / nullif(gross_sales, 0) AS refund_rate
FROM retail_sales
WHERE isfinite(total_amount)
GROUP BY category, region
