WITH sums AS (
    SELECT region, category, sum(total_amount) AS sales
    FROM retail_sales
    WHERE region IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT region, unnest((SELECT list(DISTINCT category) FROM sums)) AS category
    FROM (SELECT DISTINCT region FROM sums)
), filled AS (
    SELECT region, category, if(sales IS NULL OR isnan(sales), 0, sales) AS cell
    FROM grid LEFT JOIN sums USING (region, category)
)
SELECT region, row_number() OVER (ORDER BY region)::INT AS row_pos,
       list(category ORDER BY category) AS categories, list(cell ORDER BY category) AS cells,
       list(try_cast(round_even(round(cell, 2), 0) AS BIGINT) ORDER BY category) AS labels
FROM filled
GROUP BY region
