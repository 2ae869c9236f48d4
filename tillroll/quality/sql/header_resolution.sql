WITH headers AS (
    SELECT file_path, string_split(arg_min(line_text, line_no), ',') AS names,
           string_split(lower(arg_min(line_text, line_no)), ',') AS folded
    FROM branch_csv_lines
    GROUP BY file_path
), judged AS (
    SELECT file_path,
           CASE WHEN list_unique(folded) < len(folded) THEN 'ambiguous'
                WHEN 'category' NOT IN folded THEN 'missing_category' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN map(folded, names) END AS has
    FROM headers
)
SELECT file_path, status,
       coalesce(has['total_amount'], has['sale_amount'], has['sale_total'], has['amount']) AS amount_from,
       coalesce(has['quantity'], has['quantity_sold'], has['qty']) AS quantity_from,
       coalesce(has['profit_margin'], has['profit'], has['margin']) AS margin_from,
       coalesce(has['region'], has['sale_region']) AS region_from,
       coalesce(has['product_id'], has['sale_id']) AS product_id_from,
       coalesce(has['product_name'], has['item_name']) AS product_name_from
FROM judged
