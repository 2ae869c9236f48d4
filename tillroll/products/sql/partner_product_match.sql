-- Names within one edit share a deletion variant, and their common start and end then cover
-- all but one letter of the longer name.
WITH typed AS (
    SELECT item_name, count(*) AS row_count,
           trim(regexp_replace(lower(item_name), ' +', ' ', 'g'), ' ') AS name
    FROM partner_sales
    GROUP BY item_name
    HAVING name <> ''
), known AS (
    SELECT trim(regexp_replace(lower(product_name), ' +', ' ', 'g'), ' ') AS name, product_id,
           count(*) AS sales
    FROM retail_sales
    WHERE product_id <> ''
    GROUP BY ALL
    HAVING name <> ''
), variants AS (
    SELECT name,
           unnest([left(name, i) || substr(name, i + 2) FOR i IN range(length(name) + 1)]) AS variant
    FROM (SELECT name FROM typed UNION SELECT name FROM known)
), pairs AS (
    SELECT DISTINCT x.name AS a, y.name AS b, greatest(length(a), length(b)) AS longest
    FROM variants x JOIN variants y USING (variant)
), best AS (
    SELECT DISTINCT ON (a) a AS name, product_id, (a <> b)::INT AS distance
    FROM pairs JOIN known ON known.name = b
    WHERE list_bool_or([left(a, i) = left(b, i)
                        AND right(a, longest - 1 - i) = right(b, longest - 1 - i)
                        FOR i IN range(longest)])
    ORDER BY distance, sales DESC, product_id
)
SELECT item_name, row_count, product_id, distance
FROM typed LEFT JOIN best USING (name)
