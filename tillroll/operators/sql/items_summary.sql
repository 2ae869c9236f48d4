WITH totals AS (
    SELECT coalesce(nullif(category, ''), 'UNKNOWN_CATEGORY') AS category,
           coalesce(nullif(region, ''), 'UNKNOWN_REGION') AS region,
           if(isfinite(sum(total_amount)), sum(total_amount), NULL) AS total_sales,
           if(isfinite(avg(profit_margin)), avg(profit_margin), NULL) AS avg_profit_margin,
           sum(quantity)::BIGINT AS total_quantity
    FROM retail_sales
    GROUP BY 1, 2
)
SELECT *, if(avg_profit_margin IS NULL, [], ['avg_profit_margin']) || ['category', 'region']
          || if(total_quantity IS NULL, [], ['total_quantity'])
          || if(total_sales IS NULL, [], ['total_sales']) AS attributes
FROM totals
