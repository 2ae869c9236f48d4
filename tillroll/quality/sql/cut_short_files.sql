WITH files AS (
    SELECT folder, file_path, count(*) AS line_count,
           string_agg(line_text, chr(10) ORDER BY line_no) AS content
    FROM (SELECT 'raw' AS folder, * FROM raw_csv_lines
          UNION ALL SELECT 'branches', * FROM branch_csv_lines)
    GROUP BY ALL
)
SELECT cut.folder, cut.file_path, cut.line_count, min(whole.file_path) AS whole_path
FROM files cut JOIN files whole USING (folder)
WHERE contains(rtrim(cut.content, chr(10)), chr(10))
  AND starts_with(whole.content, cut.content) AND whole.content <> cut.content
GROUP BY ALL
