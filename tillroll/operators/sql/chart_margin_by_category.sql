WITH cells AS (
    SELECT category, nullif(avg(profit_margin), 'NaN') AS margin
    FROM retail_sales
    WHERE category IS NOT NULL
    GROUP BY category, region
), bars AS (
    SELECT category AS label, nullif(avg(margin), 'NaN') AS value FROM cells GROUP BY category
)
SELECT row_number() OVER (ORDER BY round(value, 6) DESC NULLS LAST, label)::INT AS pos, label, value
FROM bars
