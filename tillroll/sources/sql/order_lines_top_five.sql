WITH totals AS (
    SELECT r_name AS region, p_partkey::VARCHAR AS product_id, p_name AS product_name,
           sum(try_cast(trunc(l_quantity) AS BIGINT))::BIGINT AS units_sold,
           sum(l_extendedprice * (1 - l_discount)) AS total_revenue
    FROM lineitem
    JOIN part ON l_partkey = p_partkey
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    GROUP BY ALL
)
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY units_sold DESC NULLS LAST, product_id)::INT AS rank,
       product_id, product_name, units_sold, total_revenue
FROM totals
QUALIFY rank <= 5
