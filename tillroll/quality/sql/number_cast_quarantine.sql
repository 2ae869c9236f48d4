WITH cells AS (
    SELECT sale_id, unnest(['total_amount', 'profit', 'quantity']) AS column_name,
           unnest([total_amount, profit, quantity]) AS raw_text
    FROM text_sales
), trimmed AS (
    SELECT *, trim(raw_text, E' \t\n\r\f' || chr(11)) AS text, column_name = 'quantity' AS is_count
    FROM cells
)
SELECT sale_id, column_name, raw_text,
       CASE WHEN regexp_full_match(text, '(?i)[+-]?(nan|inf|infinity)') THEN 'not_finite'
            WHEN NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 OR is_count AND contains(lower(text), 'e') THEN 'not_a_number'
            WHEN is_count AND regexp_matches(text, '^[+-]?\d')
                 AND try_cast(split_part(text, '.', 1) AS BIGINT) IS NULL THEN 'out_of_range'
            WHEN NOT coalesce(isfinite(try_cast(text AS DOUBLE)), false) THEN 'out_of_range'
            WHEN is_count AND rtrim(split_part(text, '.', 2), '0') <> '' THEN 'fraction_lost'
       END AS reason
FROM trimmed
WHERE text <> '' AND reason IS NOT NULL
