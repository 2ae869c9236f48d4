WITH versions AS (
    SELECT *, date_trunc('month', sold_at)::DATE AS sale_month,
           sale_month + INTERVAL 1 MONTH + INTERVAL 72 HOUR AS closes_at,
           if(isfinite(total_amount), total_amount, 0)::DECIMAL(28, 6) AS money,
           if(sale_id IS NULL, loaded_at, first(loaded_at) OVER in_turn) AS known_from,
           if(sale_id IS NULL, NULL, lead(loaded_at) OVER in_turn) AS replaced_at
    FROM retail_sales
    WINDOW in_turn AS (
        PARTITION BY sale_id
        ORDER BY loaded_at, quantity NULLS FIRST, total_amount NULLS FIRST, profit_margin NULLS FIRST,
                 sold_at NULLS FIRST, region NULLS FIRST, category NULLS FIRST)
), states AS (
    SELECT *, replaced_at IS NULL AS is_final,
           loaded_at < closes_at AND (is_final OR replaced_at >= closes_at) AS is_closed
    FROM versions
    WHERE sold_at IS NOT NULL
), cells AS (
    SELECT sale_month, category, region,
           count(*) FILTER (is_closed) AS closed_rows, count(*) FILTER (is_final) AS final_rows,
           round(sum(if(is_closed, money, 0)), 2) AS closed,
           round(sum(if(is_final AND known_from >= closes_at, money, 0)), 2) AS late,
           round(sum(if(is_final, money, 0)), 2) AS final
    FROM states
    WHERE is_closed OR is_final
    GROUP BY ALL
)
SELECT sale_month, category, region, closed_rows, final_rows, closed::DOUBLE AS closed_sales,
       late::DOUBLE AS late_sales, (final - closed - late)::DOUBLE AS correction_sales,
       final::DOUBLE AS final_sales
FROM cells
