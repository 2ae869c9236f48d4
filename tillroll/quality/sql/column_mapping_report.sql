WITH counts AS (
    SELECT 'retail_sales' AS feed, count(*) AS row_count, count(COLUMNS(*)) FROM retail_sales
    UNION ALL BY NAME
    SELECT 'till_sales' AS feed, count(*) AS row_count, count(COLUMNS(*)) FROM till_sales
    UNION ALL BY NAME
    SELECT 'partner_sales' AS feed, count(*) AS row_count, count(COLUMNS(*)) FROM partner_sales
    UNION ALL BY NAME
    SELECT 'kiosk_sales' AS feed, count(*) AS row_count, count(COLUMNS(*)) FROM kiosk_sales
    UNION ALL BY NAME
    SELECT 'text_sales' AS feed, count(*) AS row_count, count(COLUMNS(*)) FROM text_sales
), feeds AS (
    SELECT feed, row_count, map(list(name), list(value)) AS filled
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (feed, row_count)))
    GROUP BY ALL
), rules (candidates, fallback) AS (
    VALUES (['total_amount', 'sale_amount', 'sale_total', 'amount'], '0.0'),
           (['quantity', 'quantity_sold', 'qty'], '1'),
           (['profit_margin', 'profit', 'margin'], '0.0'),
           (['region', 'sale_region'], 'UNKNOWN'),
           (['product_id', 'sale_id'], 'UNKNOWN_PRODUCT'),
           (['product_name', 'item_name'], 'UNKNOWN_NAME')
), offers AS (
    SELECT *, [name FOR name IN candidates IF map_contains(filled, name)] AS present FROM feeds, rules
)
SELECT feed, candidates[1] AS column_name, present[1] AS source_column,
       CASE WHEN source_column IS NULL THEN 'defaulted' WHEN source_column = column_name THEN 'kept'
            WHEN source_column = 'profit' THEN 'derived' ELSE 'mapped' END AS origin,
       if(source_column IS NULL, fallback, NULL) AS default_value, present[2:] AS passed_over,
       row_count, coalesce(row_count - filled[source_column], 0) AS null_rows
FROM offers
