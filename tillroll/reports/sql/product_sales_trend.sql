WITH months AS (
    SELECT product_id, (year(sold_at) - 2023) * 12 + month(sold_at) - 1 AS x, sum(quantity) AS units
    FROM retail_sales
    WHERE year(sold_at) IN (2023, 2024) AND quantity IS NOT NULL AND product_id <> ''
    GROUP BY ALL
), series AS (
    SELECT product_id, x, units, coalesce(units, 0)::DOUBLE AS y
    FROM (SELECT product_id, unnest(range(24)) AS x FROM (SELECT DISTINCT product_id FROM months))
    LEFT JOIN months USING (product_id, x)
)
SELECT product_id, sum(units)::BIGINT AS units_sold, count(units)::INT AS active_months,
       regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       if(min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared
FROM series
GROUP BY product_id
