WITH bars AS (
    SELECT coalesce(category, 'None') AS label, nullif(sum(total_amount), 'NaN') AS value
    FROM retail_sales
    GROUP BY category
)
SELECT row_number() OVER (ORDER BY round(value, 6) DESC NULLS LAST, label)::INT AS pos, label, value
FROM bars
