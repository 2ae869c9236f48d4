-- One row of nulls, which is subtracted again, keeps the columns of an empty table.
WITH padded AS (
    SELECT * FROM retail_sales UNION ALL BY NAME SELECT NULL::BIGINT AS sale_id
), cells AS (
    SELECT unnest(['region', 'category', 'product_id', 'product_name', 'note']) AS column_name,
           'text' AS kind, unnest([region, category, product_id, product_name, note]) AS value
    FROM padded
    UNION ALL
    SELECT unnest(['total_amount', 'profit_margin']), 'double',
           unnest([if(total_amount = 0, 0, total_amount), if(profit_margin = 0, 0, profit_margin)])::VARCHAR
    FROM padded
    UNION ALL
    SELECT unnest(['sale_id', 'sold_at', 'loaded_at', 'quantity']), 'other',
           unnest([sale_id::VARCHAR, sold_at::VARCHAR, loaded_at::VARCHAR, quantity::VARCHAR])
    FROM padded
)
SELECT column_name, count(*) - 1 AS row_count, count(*) - 1 - count(value) AS null_count,
       count(DISTINCT if(kind = 'double', replace(value, '-nan', 'nan'), value)) AS distinct_count,
       if(kind = 'text', count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
       if(kind = 'text', max(length(value)), NULL)::INT AS max_length,
       if(kind = 'double', count(*) FILTER (regexp_matches(value, 'nan|inf')), NULL) AS non_finite_count
FROM cells
GROUP BY column_name, kind
