WITH judged AS (
    SELECT *,
           CASE WHEN region IS NULL OR category IS NULL THEN 'null_key'
                WHEN total_amount IS NULL THEN 'no_amount'
                WHEN NOT isfinite(total_amount) THEN 'non_finite'
                WHEN bool_or(NOT isfinite(total_amount)) OVER (PARTITION BY category, region)
                    THEN 'spoiled_total'
                ELSE 'reported' END AS outcome
    FROM retail_sales
)
SELECT region, outcome, count(*) AS row_count,
       sum(total_amount) FILTER (isfinite(total_amount)) AS total_sales,
       sum(quantity)::BIGINT AS total_quantity
FROM judged
GROUP BY region, outcome
