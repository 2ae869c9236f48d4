SELECT region, category, sale_id::VARCHAR AS product_id, item_name AS product_name,
       sale_total::DOUBLE AS total_amount, qty::BIGINT AS quantity, margin AS profit_margin
FROM partner_sales
