WITH lines AS (
    SELECT p_type AS category, r_name AS region, l_extendedprice * (1 - l_discount) AS amount,
           amount - l_quantity * p_retailprice AS profit,
           try_cast(trunc(l_quantity) AS BIGINT) AS quantity
    FROM lineitem
    JOIN part ON l_partkey = p_partkey
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
)
SELECT category, region, sum(amount) AS total_sales,
       avg(100 * profit / if(amount = 0, 1, amount)) AS avg_profit_margin,
       sum(quantity)::BIGINT AS total_quantity
FROM lines
GROUP BY category, region
