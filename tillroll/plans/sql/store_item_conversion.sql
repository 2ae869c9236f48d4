WITH items AS (
    SELECT sale_id, replace(strftime(sold_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS sold_at,
           settled_on::VARCHAR AS settled_on, region, category, item_name, sale_total, qty,
           try_cast(margin::VARCHAR AS DECIMAL(38, 18)) AS margin, is_gift,
           to_json(tags)::VARCHAR AS tags
    FROM partner_sales
)
SELECT *, list_count([sale_id::VARCHAR, sold_at, settled_on, region, category, item_name,
                      sale_total::VARCHAR, qty::VARCHAR, margin::VARCHAR, is_gift::VARCHAR,
                      tags])::INT AS attribute_count
FROM items
