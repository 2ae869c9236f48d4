WITH feeds (feed, category, region, amount, quantity, margin_or_profit, is_profit) AS (
    SELECT 'retail', category, region, total_amount, quantity, profit_margin, false FROM retail_sales
    UNION ALL
    SELECT 'till', category, sale_region, sale_amount, quantity_sold, profit, true FROM till_sales
    UNION ALL
    SELECT 'partner', category, region, sale_total::DOUBLE, qty, margin, false FROM partner_sales
    UNION ALL
    SELECT 'kiosk', category::VARCHAR, 'UNKNOWN', amount, 1, 0, false FROM kiosk_sales
    UNION ALL
    SELECT 'text', category, region,
           try_cast(regexp_extract(total_amount, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE),
           try_cast(regexp_extract(regexp_replace(quantity, '^\s*[+-]?\.\d', '0.'),
                                   '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT),
           try_cast(regexp_extract(profit, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE), true
    FROM text_sales
), finite AS (
    SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount,
                      if(isfinite(margin_or_profit), margin_or_profit, NULL) AS margin_or_profit)
    FROM feeds
)
SELECT category, region, count(DISTINCT feed)::INT AS feed_count, count(*) AS row_count,
       sum(amount) AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       avg(margin_or_profit * if(is_profit, 100 / if(amount = 0, 1, amount), 1)) AS avg_profit_margin
FROM finite
GROUP BY category, region
