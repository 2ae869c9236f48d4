WITH files AS (
    SELECT folder, file_path, count(*) AS line_count, list(line_text ORDER BY line_no) AS content
    FROM (SELECT 'raw' AS folder, * FROM raw_csv_lines
          UNION ALL
          SELECT 'branches', * FROM branch_csv_lines)
    GROUP BY folder, file_path
)
SELECT folder, file_path, line_count, min(file_path) OVER copies AS original_path,
       count(*) OVER copies AS deliveries, file_path <> min(file_path) OVER copies AS is_repeat
FROM files
WINDOW copies AS (PARTITION BY folder, content)
