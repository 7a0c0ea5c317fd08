-- uses: file_lines, file_cells, file_statuses
WITH expected AS (
    SELECT feed, kind, unnest(string_split(listed, ' ')) AS name
    FROM (VALUES
        ('moments', 'bigint', 'game_id event_id team_id player_id'),
        ('moments', 'int', 'quarter'),
        ('moments', 'float', 'x_loc y_loc radius game_clock shot_clock'),
        ('events', 'bigint', 'game_id eventnum player1_id player1_team_id'),
        ('events', 'int', 'eventmsgtype quarter'),
        ('events', 'text', 'pctimestring homedescription visitordescription'),
        ('minutes', 'bigint', 'game_id player_id'),
        ('minutes', 'float', 'sec')
    ) AS kinds(feed, kind, listed)
),
headers AS (SELECT file_id, fields AS header_fields FROM file_lines WHERE line_no = 1),
line_counts AS (
    SELECT file_id, count(*) AS data_lines,
           count(*) FILTER (len(fields) <> len(header_fields)) AS ragged_lines
    FROM file_lines JOIN headers USING (file_id)
    WHERE line_no > 1
    GROUP BY ALL
),
bad AS (
    SELECT file_id, count(*) AS bad_numbers
    FROM file_cells JOIN expected USING (feed, name)
    WHERE raw IS NOT NULL
      AND CASE kind WHEN 'bigint' THEN whole IS NULL
                    WHEN 'int' THEN try_cast(whole AS INT) IS NULL
                    WHEN 'float' THEN fractional IS NULL END
    GROUP BY ALL
),
absent_names AS (
    SELECT file_id, string_agg(name, ',' ORDER BY name) AS missing_columns
    FROM file_statuses
    JOIN expected USING (feed)
    ANTI JOIN (SELECT file_id, lower(unnest(header_fields)) AS name FROM headers)
        USING (file_id, name)
    GROUP BY ALL
)
SELECT file_id, feed, status,
       coalesce(data_lines, 0) AS data_lines, coalesce(ragged_lines, 0) AS ragged_lines,
       coalesce(bad_numbers, 0) AS bad_numbers, coalesce(missing_columns, '') AS missing_columns
FROM file_statuses
LEFT JOIN line_counts USING (file_id)
LEFT JOIN bad USING (file_id)
LEFT JOIN absent_names USING (file_id)
