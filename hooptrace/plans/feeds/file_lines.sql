-- Every non-empty line of every file, and each header, as a list of unquoted fields.
SELECT file_id, feed, line_no,
       list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda field:
               CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
       ) AS fields
FROM (
    SELECT file_id, feed, unnest(lines) AS line, generate_subscripts(lines, 1)::BIGINT AS line_no
    FROM (SELECT file_id, feed, regexp_split_to_array(body, '\r?\n') AS lines FROM csv_files)
)
WHERE line <> '' OR line_no = 1
