SELECT 'UNKNOWN' AS region, category, 'UNKNOWN_PRODUCT' AS product_id,
       'UNKNOWN_NAME' AS product_name, amount AS total_amount, 1::BIGINT AS quantity,
       0::DOUBLE AS profit_margin
FROM kiosk_sales
