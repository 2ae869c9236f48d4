WITH headers AS (
    SELECT file_path, min(line_no) AS header_no,
           string_split(lower(arg_min(line_text, line_no)), ',') AS names
    FROM branch_csv_lines
    GROUP BY file_path
), records AS (
    SELECT *, len(regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)')) AS width
    FROM branch_csv_lines JOIN headers USING (file_path)
    WHERE line_no > header_no AND line_text <> ''
)
SELECT file_path, line_no,
       CASE WHEN list_unique(names) < len(names) OR 'category' NOT IN names THEN 'bad_header'
            WHEN NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN 'bad_quoting'
            WHEN width < len(names) THEN 'too_few_fields'
            WHEN width > len(names) THEN 'too_many_fields' END AS reason,
       line_text
FROM records
WHERE reason IS NOT NULL
