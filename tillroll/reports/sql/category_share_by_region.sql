WITH cells AS (
    SELECT region, category, round(sum(total_amount), 2)::DECIMAL(28, 2) AS sales
    FROM retail_sales
    WHERE region IS NOT NULL AND category IS NOT NULL AND isfinite(total_amount)
    GROUP BY ALL
), totals AS (
    SELECT region, category, sales::DOUBLE AS total_sales,
           sum(sales) OVER (PARTITION BY region)::DOUBLE AS of_region,
           sum(sales) OVER (PARTITION BY category)::DOUBLE AS of_category,
           sum(sales) OVER ()::DOUBLE AS of_all
    FROM cells
)
SELECT region, category, total_sales,
       if(of_region > 0, total_sales / of_region, NULL) AS share_of_region,
       if(of_category > 0, total_sales / of_category, NULL) AS share_of_category,
       if(least(of_region, of_category, of_all) > 0,
          total_sales / of_region / (of_category / of_all), NULL) AS sales_index
FROM totals
