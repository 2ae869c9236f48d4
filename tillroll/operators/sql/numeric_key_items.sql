SELECT coalesce(nullif(category, 0)::VARCHAR, 'UNKNOWN_CATEGORY') AS category, 'UNKNOWN' AS region,
       if(isfinite(sum(amount)), sum(amount), NULL) AS total_sales,
       0::DOUBLE AS avg_profit_margin, count(*) AS total_quantity,
       ['avg_profit_margin', 'category', 'region', 'total_quantity']
           || if(isfinite(sum(amount)), ['total_sales'], []) AS attributes
FROM kiosk_sales
GROUP BY 1
