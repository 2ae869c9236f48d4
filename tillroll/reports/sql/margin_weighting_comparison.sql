WITH margins AS (
    SELECT category, region, if(isfinite(profit_margin), profit_margin, NULL) AS margin,
           if(margin IS NOT NULL AND isfinite(total_amount) AND total_amount > 0,
              total_amount, NULL) AS weight
    FROM retail_sales
    WHERE category IS NOT NULL
), regional AS (
    SELECT category, avg(mean) AS region_mean
    FROM (SELECT category, avg(margin) AS mean FROM margins GROUP BY category, region)
    GROUP BY category
)
SELECT category, count(margin) AS margin_rows, avg(margin) AS row_mean,
       any_value(region_mean) AS region_mean, sum(margin * weight) / sum(weight) AS weighted_mean
FROM margins JOIN regional USING (category)
GROUP BY category
