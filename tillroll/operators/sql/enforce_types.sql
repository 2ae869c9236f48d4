WITH typed AS (
    SELECT sale_id, region, category, product_id, product_name,
           '(?i)\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)\s*' AS number,
           if(regexp_full_match(t.total_amount, number), try_cast(t.total_amount AS DOUBLE), NULL) AS amount,
           if(regexp_full_match(t.profit, number), try_cast(t.profit AS DOUBLE), NULL) AS gain,
           try_cast(regexp_extract(regexp_replace(t.quantity, '^\s*[+-]?\.\d', '0.'),
                                   '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT) AS units
    FROM text_sales t
)
SELECT sale_id, region, category, product_id, product_name, amount AS total_amount,
       units AS quantity, gain / if(amount = 0, 1, amount) * 100 AS profit_margin
FROM typed
