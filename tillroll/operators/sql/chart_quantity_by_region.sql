WITH bars AS (
    SELECT coalesce(region, 'None') AS label, sum(quantity)::DOUBLE AS value
    FROM retail_sales
    GROUP BY region
)
SELECT row_number() OVER (ORDER BY value NULLS LAST, label)::INT AS pos, label, value
FROM bars
