SELECT * EXCLUDE (note)
FROM retail_sales
WHERE sale_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sale_id
    ORDER BY loaded_at DESC, quantity DESC NULLS LAST, total_amount DESC NULLS LAST,
             profit_margin DESC NULLS LAST, sold_at DESC NULLS LAST, region DESC NULLS LAST,
             category DESC NULLS LAST, product_id DESC NULLS LAST, product_name DESC NULLS LAST) = 1
