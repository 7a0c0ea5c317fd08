-- uses: file_lines
-- Every data line's field under each header name, read as text and as either kind of number.
WITH headers AS (
    SELECT file_id, name, min(place) AS place
    FROM (
        SELECT file_id, lower(unnest(fields)) AS name, generate_subscripts(fields, 1) AS place
        FROM file_lines
        WHERE line_no = 1
    )
    GROUP BY ALL
),
cells AS (
    SELECT file_id, feed, line_no, name, nullif(fields[place], '') AS raw, trim(raw, ' ') AS bare
    FROM file_lines JOIN headers USING (file_id)
    WHERE line_no > 1
)
SELECT file_id, feed, line_no, name, raw,
       CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN try_cast(split_part(bare, '.', 1) AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(bare AS FLOAT))
            THEN try_cast(bare AS FLOAT) END AS fractional
FROM cells
