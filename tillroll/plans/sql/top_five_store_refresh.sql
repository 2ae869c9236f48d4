WITH totals AS (
    SELECT coalesce(nullif(region, ''), 'UNKNOWN_REGION') AS region,
           coalesce(nullif(product_id, ''), 'UNKNOWN_PRODUCT') AS product_id,
           sum(quantity)::BIGINT AS units_sold
    FROM retail_sales
    GROUP BY 1, 2
), lists AS (
    SELECT *, row_number() OVER (PARTITION BY region
                                 ORDER BY units_sold DESC NULLS LAST, product_id)::INT AS rank
    FROM totals
    QUALIFY rank <= 5
)
SELECT region, product_id, if(old.region IS NULL, 'add', 'replace') AS action,
       old.rank AS old_rank, lists.rank, lists.units_sold
FROM lists LEFT JOIN top_five_store old USING (region, product_id)
UNION ALL
SELECT region, product_id, 'delete', rank, NULL, NULL
FROM top_five_store ANTI JOIN lists USING (region, product_id)
WHERE region IN (SELECT region FROM lists)
UNION ALL
SELECT region, product_id, 'keep', rank, rank, units_sold
FROM top_five_store ANTI JOIN lists USING (region)
