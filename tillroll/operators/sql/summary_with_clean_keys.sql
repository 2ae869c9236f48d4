WITH cleaned AS (
    SELECT *,
           list_transform([category, region], lambda key: upper(replace(trim(
               regexp_replace(nfc_normalize(key), '[\p{Z}\t-\r\x{85}]+', ' ', 'g'), ' '), 'ß', 'ss'))) AS keys
    FROM retail_sales
)
SELECT coalesce(nullif(keys[1], ''), 'UNKNOWN_CATEGORY') AS category,
       coalesce(nullif(keys[2], ''), 'UNKNOWN_REGION') AS region,
       count(DISTINCT [c.category, c.region]) AS spellings, count(*) AS row_count,
       sum(total_amount) FILTER (isfinite(total_amount)) AS total_sales,
       avg(profit_margin) FILTER (isfinite(profit_margin)) AS avg_profit_margin,
       sum(quantity)::BIGINT AS total_quantity
FROM cleaned c
GROUP BY 1, 2
